"""Jobs over the harvest inputs: landed pages, the ledger and contributor lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.columns import repo_key
from repolens.operators import versions
from repolens.operators.clean import clean_repos as flatten_repos
from repolens.operators.harvest import new_records
from repolens.operators.keys import enrich_by_priority, last_per_key, ledger_keys, unmatched_keys
from repolens.operators.stats import population_stats
from repolens.sources import landed
from repolens.sources.tables import read_table


def seen_key_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct keys of the seen-key ledger, stripped of surrounding white space."""
    return ledger_keys(read_table(spark, base_dir, "seen_keys"))


def unpack_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per repository node of every successful landed search page."""
    return landed.unpack_search_pages(read_table(spark, base_dir, "search_pages"))


def repository_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of each repository's metadata across search runs: one row per change."""
    return versions.repository_versions(versions.repository_copies(read_table(spark, base_dir, "search_pages")))


def unpack_rest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ``(year, owner, name)`` row per item of successful REST search pages."""
    return landed.unpack_rest_pages(read_table(spark, base_dir, "rest_search_pages"))


def harvest_new_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of landed pages whose key is new and that have a primary language."""
    return new_records(read_table(spark, base_dir, "search_pages"), seen_key_set(spark, base_dir))


def count_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contributors per repository summed over its landed list pages."""
    return landed.count_contributors(read_table(spark, base_dir, "contributor_pages"))


def rest_sample(rest_pages: DataFrame) -> DataFrame:
    """Items of each year's REST search, up to the first missing, failed or empty page.

    Sizes are read from the JSON before anything is shuffled; one landing is
    kept per ``(year, page)`` (copies share a ``landed_id``), and only the
    items of kept pages before the stop survive.
    """
    parsed = rest_pages.select("landed_id", "year", "page", "status",
                               F.from_json("body", landed.REST_SEARCH_BODY).alias("p"))
    small = parsed.select("year", "page", F.struct(
        "landed_id", "status", F.coalesce(F.size("p.items"), F.lit(0)).alias("n"),
        F.col("p.items").isNotNull().alias("has_items")).alias("s"))
    chosen = small.groupBy("year", "page").agg(F.min("s").alias("s")).select("year", "page", "s.*")
    usable = (F.col("status") == 200) & F.col("has_items") & (F.col("n") >= 1)
    run = landed.contiguous_run(chosen, ["year"], "page", usable, F.col("n"))
    kept = chosen.join(run.select("year", "stop_page"), "year") \
        .filter(F.col("page") < F.col("stop_page")).select("landed_id")
    items = landed.rest_items(rest_pages).dropDuplicates(["landed_id", "item_index"])
    return items.join(kept, "landed_id", "left_semi")


def yearly_contributor_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-year searched repositories with their contributor counts (0 when unknown)."""
    sample = rest_sample(read_table(spark, base_dir, "rest_search_pages"))
    counts = count_contributors(spark, base_dir).select("reponame", "contributors")
    out = sample.join(counts, "reponame", "left")
    return out.select("landed_id", "item_index", "year", "reponame",
                      F.coalesce("contributors", F.lit(0)).cast("bigint").alias("contributors"))


def contributor_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One contributor count per CSV key, the last line winning."""
    counts = read_table(spark, base_dir, "contributor_counts")
    return last_per_key(counts, "Repository", "line_no", ["Contributors"], count_as="lines")


def csv_lookup(counts: DataFrame) -> DataFrame:
    return last_per_key(counts.select(F.col("Repository").alias("reponame"),
                                      F.col("Contributors").alias("contributors"), "line_no"),
                        "reponame", "line_no", ["contributors"])


def fallback_lookup(fallback: DataFrame) -> DataFrame:
    keyed = fallback.select(repo_key(F.col("owner.login"), F.col("name")).alias("reponame"),
                            "contributors", "line_no")
    return last_per_key(keyed, "reponame", "line_no", ["contributors"])


def lookups(spark: SparkSession, base_dir: str) -> list[tuple[str, DataFrame]]:
    return [("csv", csv_lookup(read_table(spark, base_dir, "contributor_counts"))),
            ("fallback", fallback_lookup(read_table(spark, base_dir, "contributor_fallback")))]


def enrich(records: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_by_priority(records, "reponame", lookups(spark, base_dir), "contributors")


def keyed_repositories(spark: SparkSession, base_dir: str) -> DataFrame:
    repos = read_table(spark, base_dir, "repositories")
    return repos.select("databaseId", repo_key(F.col("owner.login"), F.col("name")).alias("reponame"),
                        "stargazerCount")


def enrich_contributors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvested records with a contributor count from the CSV lookup, else the older records."""
    out = enrich(keyed_repositories(spark, base_dir), spark, base_dir)
    return out.select("databaseId", "reponame", "stargazerCount", "contributors", "source")


def unmatched_repos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvested keys found in neither contributor lookup, with their row counts."""
    return unmatched_keys(keyed_repositories(spark, base_dir), "reponame",
                          [t for _, t in lookups(spark, base_dir)])


def contributor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population statistics of the enriched contributor counts."""
    return population_stats(enrich_contributors(spark, base_dir), "contributors")


def harvest_enrich_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """New records from landed pages, enriched, summarised as population statistics."""
    records = harvest_new_records(spark, base_dir).select("reponame")
    return population_stats(enrich(records, spark, base_dir), "contributors")


def clean_repos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat clean table derived from the nested repository records."""
    return flatten_repos(read_table(spark, base_dir, "repositories"))


def load_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every repository record into a document collection and report the count."""
    from repolens.session import run_dir
    from repolens.sources.documents import write_documents

    path = run_dir(spark, "documents")
    written = write_documents(read_table(spark, base_dir, "repositories"), path)
    return spark.createDataFrame([(path, written)], "collection string, documents_written bigint")
