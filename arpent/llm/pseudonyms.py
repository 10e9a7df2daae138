"""Format-preserving pseudonymisation of PII.

A pseudonym depends only on the original value and the key. Equal values therefore map to the same
pseudonym across documents, partitions and runs without a shuffle or lookup table, and distinct
values never collide. Anyone with the key can reverse the mapping.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.llm.batches import slices
from arpent.llm.feistel import FeistelCipher
from arpent.llm.personal_formats import PII_PREFILTER, PII_FORMATS

_RESULT = "text string, pseudonyms array<struct<kind: string, start: int, end: int>>"
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

Span = tuple[str, int, int]


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in ``text`` and record the replaced spans in ``pseudonyms``.

    Covers card and account numbers, social security and phone numbers, IP, MAC and email
    addresses, dates and credentials. Each value keeps its length, separators and validity, so text
    length is unchanged. Spans are ``(kind, start, end)`` in zero-based code points, end exclusive.

    All rows are returned, including duplicates, and no other column is read. Text that is null,
    empty or has no valid PII value is returned unchanged with an empty span list.
    """
    return _rewrite_column(docs, FeistelCipher(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise`, given the same key.

    Pseudonyms are detected with the same patterns as the originals. A pseudonym adjacent to another
    value or to more digit groups may match with different boundaries, and is then not restored.
    """
    return _rewrite_column(docs, FeistelCipher(key, inverse=True))


def rewrite_text(text: str, cipher: FeistelCipher) -> tuple[str, list[Span]]:
    """Return the text with its PII permuted, and the replaced spans ordered by position."""
    if not PII_PREFILTER.search(text):
        return text, []
    segments = []
    spans = []
    line_start = 0
    last_end = 0
    for line in text.split("\n"):
        for start, kind, pseudonym in (
            _find_replacements(line, cipher) if PII_PREFILTER.search(line) else ()
        ):
            segments += text[last_end : line_start + start], pseudonym
            last_end = line_start + start + len(pseudonym)
            spans.append((kind, line_start + start, last_end))
        line_start += len(line) + 1
    return "".join([*segments, text[last_end:]]), spans


def _find_replacements(line: str, cipher: FeistelCipher) -> list[tuple[int, str, str]]:
    replaced_mask = bytearray(len(line))
    replacements = []
    for kind, pattern, rewrite in PII_FORMATS:
        position = 0
        while match := pattern.search(line, position):
            start, end = match.span("value")
            position = end
            if any(replaced_mask[start:end]):
                continue
            if pseudonym := rewrite(match["value"], cipher):
                replaced_mask[start:end] = b"\1" * (end - start)
                replacements.append((start, kind, pseudonym))
            else:
                # A valid value may start inside an invalid match, e.g. a card number after a year.
                position = match.start() + 1
    return sorted(replacements)


def _rewrite_column(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("The key must not be empty")

    @F.arrow_udf(_RESULT)
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"text": texts.type, "pseudonyms": pa.list_(_SPAN)})
        chunks = (chunk.to_pylist() for chunk in slices(texts))
        return pa.concat_arrays(
            [
                pa.array([rewrite_text(text, cipher) for text in chunk], result_type)
                for chunk in chunks
            ]
        )

    text = F.col("text").cast("string")
    result = rewrite_batch(text)
    return docs.withColumns(
        {
            "text": F.when(text.isNotNull(), result["text"]),
            "pseudonyms": result["pseudonyms"],
        }
    )
