"""Operators for preparing LLM training data. The rest of the library does not depend on them."""

from farpoint.llm.language import fit_language_model, identify_languages
from farpoint.llm.mixing import cycle_weights, mix_sources, repeat_copies
from farpoint.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from farpoint.llm.packing import Limits, assemble_sequences, pack_examples
from farpoint.llm.quality import (
    adaptive_thresholds,
    judge_quality,
    measure_texts,
    sketch_signals,
)
from farpoint.llm.secret_scan import redact_secrets, scan_secrets
from farpoint.llm.substrings import remove_repeated_spans
from farpoint.llm.top_k import build_index, quantize, search_index
from farpoint.llm.toxicity import fit_toxicity, score_toxicity
from farpoint.llm.url_filter import judge_urls

__all__ = [
    "Limits",
    "adaptive_thresholds",
    "assemble_sequences",
    "build_index",
    "cycle_weights",
    "drop_near_duplicates",
    "find_near_duplicates",
    "fit_language_model",
    "fit_toxicity",
    "identify_languages",
    "judge_quality",
    "judge_urls",
    "measure_texts",
    "mix_sources",
    "pack_examples",
    "quantize",
    "redact_secrets",
    "remove_repeated_spans",
    "repeat_copies",
    "scan_secrets",
    "score_toxicity",
    "search_index",
    "sketch_signals",
]
