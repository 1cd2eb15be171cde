"""From raw documents to token files: one stage after the other, each on what its predecessor kept.

Every stage takes ``(spark, docs, tables)`` and returns a DataFrame. All but the
last return the columns of ``docs``; :func:`run` writes each result and
rereads it, so a lost executor never repeats an earlier stage.
"""

from civicdesk.llm.decontamination import remove_passages
from civicdesk.llm.mixing import mix_sources
from civicdesk.llm.near_duplicates import drop_near_duplicates
from civicdesk.llm.outliers import judge_quality
from civicdesk.llm.shared import Stage
from civicdesk.llm.token_files import tokenize_to_files


def quality_rules(spark, docs, tables):
    """Texts that fail the plain rules, or are outliers among their language and source, go."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def near_duplicates(spark, docs, tables):
    """One document of each group of near copies stays."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark, docs, tables):
    """Passages of benchmark items are cut out; documents that mostly consist of them go."""
    return remove_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def source_mixing(spark, docs, tables):
    """Large sources are thinned and small ones repeated."""
    return mix_sources(docs).select(*docs.columns)


def token_output(spark, docs, tables):
    """Token files, and each document's place in them."""
    return tokenize_to_files(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark, tables):
    """All stages over the documents in the folder ``tables``."""
    stage = Stage(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (name, function) in enumerate(STAGES, 1):
        docs = stage.keep(function(spark, docs, tables), f"{number}-{name.replace(' ', '-')}")
    return docs
