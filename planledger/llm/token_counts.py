"""Token counts of every prefix of a text, for truncation and budget questions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.llm.tokens import piece_counts, tokenizer_folder


def prefix_token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        folder: str | None = None) -> DataFrame:
    """Exact token counts of every prefix of each whole text that ends with a token.

    Columns: id_col, n_bytes, ``ends`` (each prefix's length in characters) and
    ``tokens`` (its token count); the last entry is the whole text.  A null or
    empty text has no prefix and empty lists.  Rows with equal or null ids are
    counted each for itself.
    """
    folder = folder or tokenizer_folder()
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counts(folder)
        for batch in batches:
            found = [*counter.prefixes(batch.column(1))]
            if not found:
                continue
            bounds = pa.array(np.concatenate([[0], np.cumsum([len(e) for e, _ in found])]), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(part).astype(np.int32)))
                     for part in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *lists],
                                             ["id", "n_bytes", "ends", "tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")) \
        .mapInArrow(count, f"id {id_type}, n_bytes long, ends array<int>, tokens array<int>") \
        .withColumnRenamed("id", id_col)


def total_tokens(tokens: Column) -> Column:
    """Token count of the whole text."""
    return F.coalesce(F.try_element_at(tokens, F.lit(-1)), F.lit(0)).cast("long")


def longest_prefix(ends: Column, tokens: Column, budget: int) -> Column:
    """Characters of the longest run of whole tokens from the start that fits in ``budget`` tokens."""
    return F.coalesce(F.get(ends, F.size(F.filter(tokens, lambda n: n <= budget)) - 1), F.lit(0))
