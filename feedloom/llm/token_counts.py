"""Token counts per document and per source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.bpe import load_bpe
from feedloom.llm.documents import text_or_empty
from feedloom.llm.tasks import map_texts, broadcast_with_code


def count_tokens(
    docs: DataFrame, tokenizer_path: str, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns, `n_bytes` and `n_tokens` for each row's full text, in one scan without a shuffle.

    Counts match the `tokenizers` library with no tokens added. A special token that appears in the text counts as one
    token. Null and empty texts have zero tokens. Rows with null or duplicate ids are counted normally.
    """
    bpe = broadcast_with_code(docs.sparkSession, load_bpe(tokenizer_path))
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return map_texts(
        docs,
        lambda texts: [bpe.value.count(texts)],
        "n_tokens bigint",
        [*carry, n_bytes],
    )


def tokens_per_source(
    docs: DataFrame, tokenizer_path: str, token_limit: int
) -> DataFrame:
    """Count documents, bytes, tokens and documents over `token_limit` per `source`. Null sources form one group."""
    return (
        count_tokens(docs, tokenizer_path, carry=["source"])
        .groupBy("source")
        .agg(
            F.count("*").alias("documents"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum("n_tokens").alias("n_tokens"),
            F.count_if(F.col("n_tokens") > token_limit).alias("over_limit"),
        )
    )
