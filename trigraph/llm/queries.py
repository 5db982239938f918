"""Predefined jobs that run each operator with its standard parameters on a directory of corpus tables.

Each job is a function ``(spark, data_dir) -> DataFrame``. Where the result can be expressed in SQL, a
DuckDB reference query named ``<JOB>_SQL`` follows the job, and the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, length, lit

from trigraph.functions.literals import explode_parameters, struct_array
from trigraph.llm._texts import word_count
from trigraph.llm.decontamination import flag_contamination
from trigraph.llm.filter_audit import apply_filters, audit_filters, with_label_flags
from trigraph.llm.html_extraction import extract_main_text
from trigraph.llm.language_model import LanguageModel
from trigraph.llm.mixing import (
    Curriculum,
    assign_schedules_round_robin,
    apply_mix_plan,
    plan_mix,
)
from trigraph.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from trigraph.llm.neighbors import nearest_neighbors
from trigraph.llm.quality import fit_quality_model, score_quality
from trigraph.llm.quality_rules import evaluate_documents
from trigraph.llm.sharding import assign_shards, rendezvous_shard, write_shards
from trigraph.llm.source_divergence import audit_sources
from trigraph.llm.tables import read_for_all_cores, read_table
from trigraph.llm.token_counts import UnigramModel, count_tokens
from trigraph.llm.urls import apply_url_rules
from trigraph.plans.scratch import materialize, scratch_path

URL_RULES = [
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
]
TOKENIZER_FILE = "piece_bpe_32k.model"
# Source weights at the start, middle and end of training. Their time averages are 3, 1 and 2.
SCHEDULE_CYCLE = [[4.0, 3.0, 2.0], [0.5, 1.0, 1.5], [1.0, 2.0, 3.0]]
SHARDS = 16
# Failure predicate for each filter: too short, too repetitive, too much uppercase, any markup symbol.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 3L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
COPY_FILTER = "E"


def standard_curriculum(documents: DataFrame) -> Curriculum:
    """Assign the standard schedules to sources round-robin, with a 150% word budget and at most two epochs."""
    return Curriculum(
        assign_schedules_round_robin(documents, SCHEDULE_CYCLE),
        budget=1.5,
        max_epochs=2,
    )


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold, one of ``num_folds``, which is excluded from training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 1, lit(False)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules = explode_parameters(
        spark, struct_array(URL_RULES, "host string, path string, verdict string")
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors, among all vectors, of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains an exact or near-exact match of a benchmark item."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    model = UnigramModel.from_sentencepiece(os.path.join(model_dir, TOKENIZER_FILE))
    return count_tokens(read_table(spark, data_dir, "documents"), model).select(
        "doc_id", "source", "n_tokens"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their four-word shingles, and keep one per cluster."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels, and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out(3))
    )
    scored_df = score_quality(documents, model)
    return scored_df.select(
        "doc_id",
        held_out(3).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard curriculum and return each document's plan, with its sampled word count as ``taken``."""
    documents = read_table(spark, data_dir, "documents")
    plan_df = materialize(plan_mix(documents, standard_curriculum(documents))).rows
    # Count words on the sorted output. Materialize the counts, or the optimizer eliminates the sort.
    mixed_df = materialize(
        apply_mix_plan(documents, plan_df).select(
            "doc_id", word_count("text").alias("size")
        )
    ).rows
    combined_df = mixed_df.withColumn("used", lit(True)).union(
        plan_df.select("doc_id", "size", lit(False))
    )
    # Rows with the same id are all sampled the same number of times.
    sample_counts = combined_df.groupBy("doc_id", "size").agg(
        expr("count_if(used) DIV count_if(NOT used)")
    )
    joined_df = plan_df.join(
        sample_counts.toDF("mixed_id", "words", "uses"),
        expr("doc_id <=> mixed_id AND size = words"),
        "left",
    )
    return joined_df.selectExpr(
        "doc_id", "size", "source_size", "target", "words * uses AS taken", "positions"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shards, then report each one's read-back checksum and its shard under 17 shards."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    path = scratch_path(spark, "shards")
    write_shards(sharded_df, path)
    text_bytes = coalesce(col("text"), lit("")).cast("binary")
    return (
        spark.read.schema(sharded_df.schema)
        .parquet(path)
        .select(
            "doc_id",
            (length(text_bytes).cast("bigint") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            lit("key").alias("law"),
            "shard",
            "slot",
            rendezvous_shard(col("doc_id"), SHARDS + 1).alias("grown_shard"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on four fifths of the documents, and score every document."""
    documents = read_table(spark, data_dir, "documents")
    scores = LanguageModel.fit(documents.filter(~held_out(5))).score(documents)
    return scores.select("doc_id", held_out(5).alias("held_out"), *scores.columns[1:])


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources within each language, using terms with a document frequency of at least ten."""
    return audit_sources(
        read_table(spark, data_dir, "documents"), min_documents=10, top_terms=10
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS overall FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, overall, coalesce(n, 0) AS n FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER own AS p,
        1 + 1000000000::HUGEINT * (overall + 2) // sum(overall + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
report AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source)
    LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM report QUALIFY part = 'pair' OR rank <= 10"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the standard rules, marking likely good ones within the hard limits as ``kept``."""
    scored_df, _ = evaluate_documents(read_for_all_cores(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per language what five filters remove in every ordering, with counts of good and toxic documents."""
    conditions = {
        filter_id: expr(condition) for filter_id, condition in TEXT_FILTERS.items()
    }
    filter_results = apply_filters(
        read_table(spark, data_dir, "documents"),
        conditions,
        COPY_FILTER,
        carry=["lang"],
    )
    label_flags = {"good": expr("quality = 1"), "toxic": expr("toxic = 1")}
    filter_results = with_label_flags(
        filter_results, read_table(spark, data_dir, "labels"), label_flags
    )
    return audit_filters(
        filter_results,
        "".join(TEXT_FILTERS) + COPY_FILTER,
        part="lang",
        marks=list(label_flags),
    )


FILTER_INTERACTIONS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
failures AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic, [
        if(len(words) < 200, 'A', NULL),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)] AS failed
    FROM docs LEFT JOIN labels USING (doc_id)),
kinds AS (SELECT *, count(*) AS n FROM failures GROUP BY ALL),
letters(x) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
steps AS (
    SELECT [a.x, b.x, c.x, d.x, e.x] AS chain, step::INTEGER AS step, chain[step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step) WHERE list_unique(chain) = 5),
fates AS (
    SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, chain[:step - 1]) AS gone FROM kinds, steps),
figures AS (
    SELECT part, array_to_string(chain, '') AS filter_order, step, letter,
        sum(if(NOT fails AND NOT gone, n, 0)) AS kept, sum(if(fails AND NOT gone, n, 0)) AS removed,
        sum(if(fails AND gone, n, 0)) AS redundant, sum(if(fails AND list_count(failed) = 1, n, 0)) AS unique_fails,
        sum(if(fails AND NOT gone AND good, n, 0)) AS good_lost,
        sum(if(fails AND NOT gone AND toxic, n, 0)) AS toxic_lost
    FROM fates GROUP BY ALL)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter) AS shapley FROM figures"""
