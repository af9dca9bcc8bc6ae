"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
returns a DataFrame; all but the last return the columns of ``documents``. ``run``
applies them one after the other and writes what each returns under the shared
checkpoint folder, so a lost executor repeats no earlier stage. Any column may hold
nulls, further columns are carried along, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.decontaminate import without_benchmark_passages
from linecraft.llm.language import drop_unidentified, learn_languages
from linecraft.llm.near_duplicates import near_duplicates
from linecraft.llm.packing import pack_documents
from linecraft.llm.personal_data import mask_personal_data
from linecraft.operators.joins import materialize
from linecraft.session import write_intermediate
from linecraft.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language, such as empty ones."""
    return drop_unidentified(docs, learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group. Rows that
    repeat an id are one document and stay or go together; rows without an id stay."""
    groups = near_duplicates(docs)
    copies, _ = materialize(groups.where("doc_id <> component_id").select("doc_id"))
    return docs.join(copies.join_side(), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = read_table(spark, tables_dir, "benchmark", ("item_id", "text"))
    return without_benchmark_passages(docs, benchmark).select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_intermediate(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
