"""From raw documents to packed training sequences, one Parquet table per stage.

``STAGES`` names the stages in order. Each is a function (spark, docs, tables)
that gets the rows its predecessor kept; all but the last return the columns of
the documents. ``run`` writes every stage's rows to the shared work folder and
reads them again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import benchmark_blocks, without_leaks
from strata.llm.language import UNDETERMINED, labelled_samples, language_column
from strata.llm.packing import pack_documents
from strata.llm.private_data import find_private, redact
from strata.llm.queries import word_tokenizer
from strata.llm.simhash import near_duplicates
from strata.sources.store import shared_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter; set ``lang`` to the language found.

    Where no document is labelled there is nothing to learn from, and the rest
    keep their ``lang``. NULL and empty texts go; repeated rows all stay; an
    empty table stays empty.
    """
    found = language_column(F.col("text"), labelled_samples(docs))
    # A generator, so that Spark works the language out once and not again for the filter.
    parsed = docs.select("*", F.inline(F.array(found)).alias("__found", "__score"))
    seen = F.col("__found") != UNDETERMINED
    return (parsed.filter(seen | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.when(seen, F.col("__found")).otherwise(F.col("lang"))).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first row of each group of near-duplicates.

    Rows are numbered, and kept or dropped by that number, so copies that repeat
    an id or have none are reduced to one as well. NULL, empty and blank texts
    are one group; an empty table stays empty.
    """
    path = f"{shared_work_dir(spark, 'numbered')}/documents"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicates(numbered, id_col="__row", words=4, distance=4)
    others = groups.filter("__row != component_id").select("__row")
    return numbered.join(others, "__row", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark.

    NULL and empty texts repeat nothing and stay, as does every row if the
    benchmark is empty.
    """
    return without_leaks(docs, benchmark_blocks(spark.read.parquet(f"{tables}/benchmark.parquet")))


def redact_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows.

    Every row stays, repeated ones too, and a NULL text stays NULL.
    """
    found = find_private(docs).withColumn("text", redact(F.col("text"), F.col("spans")))
    return found.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every document in sequences of 4,096 tokens; a NULL text is an empty one."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("private data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = shared_work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{place}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
