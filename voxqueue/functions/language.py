"""Target language to recognizer language code."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported target languages and the recognizer's language code for each.
LANGUAGE_CODES = {
    "en": "en-US",
    "ja": "ja-JP",
    "zh": "cmn-Hans-CN",
    "es": "es-ES",
    "ru": "ru-RU",
    "de": "de-DE",
    "fr": "fr-FR",
    "ko": "ko-KR",
}


def lang_code(to_lang: str | Column) -> Column:
    """Exact, case-sensitive lookup; anything unsupported, null included, is null."""
    c = F.col(to_lang) if isinstance(to_lang, str) else to_lang
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(LANGUAGE_CODES.items())])
    return F.when(c.isNotNull(), F.try_element_at(table, c))
