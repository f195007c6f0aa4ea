"""Corpus pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Both classifiers are
trained on the labelled tables in the data directory ``sf_dir``. All stages except the last preserve their input
columns, regardless of name, and never truncate text. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from millrace.llm import corpus
from millrace.llm.credentials import redact_secrets
from millrace.llm.language_id import UNDETERMINED, with_language
from millrace.llm.queries import build_packing_plan
from millrace.llm.text_dedup import drop_near_duplicates
from millrace.llm.toxicity import with_toxicity
from millrace.plans.lineage import Workspace, materialise

# Low enough to keep a text that is evenly split between two known languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no known language with enough confidence."""
    scored = with_language(
        _nest_row_as_doc(docs), corpus.train_corpus_language_model(spark, sf_dir)
    )
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    ).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    scored = with_toxicity(
        _nest_row_as_doc(docs), corpus.train_corpus_toxicity_model(spark, sf_dir)
    )
    return scored.filter(col("score") < corpus.TOXICITY_THRESHOLD).select("doc.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster. Documents without words are never clustered."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars`` where the text changes. No rows are dropped."""
    is_changed = col("text") != col("doc.text")
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", when(is_changed, length("text")).otherwise(col("doc.n_chars"))
        )
    return (
        redact_secrets(_nest_row_as_doc(docs)).select(doc.alias("doc")).select("doc.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null or empty text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", keep_one_per_group),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to shared storage."""
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.materialise(stage(spark, docs, sf_dir))
            workspace.keep_latest(1)
        return materialise(final_stage(spark, docs, sf_dir))


def _nest_row_as_doc(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a ``doc`` struct, so that added columns cannot overwrite input ones."""
    return docs.select("text", struct("*").alias("doc"))
