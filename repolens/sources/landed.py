"""Landed API pages: JSON bodies stored one page per row.

Pages fetched from the search and contributor APIs land in tables, one page
per row; turning them into rows is an ordinary distributed parse
(``from_json`` + ``posexplode``), so no HTTP client is part of a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions.columns import parse_time, repo_key
from repolens.sources.schemas import REST_SEARCH_BODY, SEARCH_PAGE_BODY


def search_page_ok(parsed: Column) -> Column:
    """A search page succeeded: no non-empty ``errors`` and ``data.search`` present."""
    errors = parsed["errors"]
    no_errors = errors.isNull() | (F.size(errors) == 0)
    return no_errors & parsed["data"]["search"].isNotNull()


def search_nodes(pages: DataFrame, body: str = "body",
                 keep: tuple[str, ...] = ("landed_id", "page")) -> DataFrame:
    """One row per ``edges[].node`` of successful search pages.

    Columns: the ``keep`` envelope columns, ``edge_index`` (0-based position
    in ``edges``) and ``node`` (the full nested record).  Failed pages give
    no rows and never abort the job.  Copies of a page are not removed here;
    callers deduplicate on their own keys after projecting, so that only
    small rows are shuffled.
    """
    parsed = pages.select(*keep, F.from_json(F.col(body), SEARCH_PAGE_BODY).alias("p"))
    ok = parsed.filter(search_page_ok(F.col("p")))
    return ok.select(*keep, F.posexplode(F.col("p.data.search.edges")).alias("edge_index", "edge")) \
        .select(*keep, F.col("edge_index").cast("int").alias("edge_index"), F.col("edge.node").alias("node"))


def node_columns(node: str = "node") -> list[Column]:
    """The flat projection of a search node used by the harvest queries."""
    n = F.col(node)
    return [
        repo_key(n["owner"]["login"], n["name"]).alias("reponame"),
        n["owner"]["login"].alias("owner_login"),
        n["name"].alias("name"),
        n["primaryLanguage"]["name"].alias("primary_language"),
        parse_time(n["createdAt"]).alias("created_at"),
        n["stargazerCount"].alias("stargazerCount"),
        n["issues"]["totalCount"].alias("issues"),
        F.coalesce(F.array_size(n["languages"]["nodes"]), F.lit(0)).cast("int").alias("language_count"),
    ]


def unpack_search_pages(pages: DataFrame) -> DataFrame:
    """Flatten landed search pages into one row per returned node.

    Pages landed twice (same ``landed_id``) count once; a repository listed
    on two pages, or twice on one page, gives two rows.
    """
    nodes = search_nodes(pages)
    flat = nodes.select("landed_id", "page", "edge_index", *node_columns())
    return flat.dropDuplicates(["landed_id", "edge_index"]).select(
        "landed_id", "page", "edge_index", "reponame", "owner_login", "name",
        "primary_language", "created_at", "stargazerCount", "issues", "language_count")


def rest_items(pages: DataFrame) -> DataFrame:
    """Items of landed REST search pages with status 200; a missing list is empty."""
    parsed = pages.select("landed_id", "year", "page", "status",
                          F.from_json("body", REST_SEARCH_BODY).alias("p"))
    ok = parsed.filter((F.col("status") == 200) & F.col("p.items").isNotNull())
    return ok.select("landed_id", "year", "page",
                     F.posexplode("p.items").alias("item_index", "item")).select(
        "landed_id", "year", "page", F.col("item_index").cast("int").alias("item_index"),
        F.col("item.owner.login").alias("owner_login"), F.col("item.name").alias("name"),
        repo_key(F.col("item.owner.login"), F.col("item.name")).alias("reponame"))


def unpack_rest_pages(pages: DataFrame) -> DataFrame:
    """Flatten per-year REST search pages into ``(year, owner, name)`` rows."""
    return rest_items(pages).dropDuplicates(["landed_id", "item_index"])


def contiguous_run(pages: DataFrame, group_cols: list[str], page_col: str,
                   usable: Column, size: Column) -> DataFrame:
    """Walk pages 1, 2, ... per group and stop at the first missing or unusable page.

    Returns one row per group with ``stop_page`` (the first page not used),
    ``pages_used``, ``total`` (sum of ``size`` over used pages) and
    ``stop_ok_empty`` (the stop page exists, is well formed and empty).

    The stop is the smallest of: an unusable page, the successor of a page
    whose successor is missing, and page 1 when it is missing.  Successors
    are found with an anti-join keyed by ``(group, page)``, so a group with a
    very large number of pages is spread over many tasks; every reduction is
    a partially aggregated ``min``, ``sum`` or ``max``.
    """
    g = list(group_cols)
    rows = pages.select(*g, F.col(page_col).cast("bigint").alias("page"), usable.alias("usable"),
                        size.cast("bigint").alias("size"))
    present = rows.select(*g, "page").distinct()
    bad = rows.filter(~F.col("usable")).select(*g, "page")
    succ = present.select(*g, (F.col("page") + 1).alias("page")).join(present, g + ["page"], "left_anti")
    keys = present.select(*g).distinct()
    first_missing = keys.join(present.filter(F.col("page") == 1).select(*g), g, "left_anti") \
        .select(*g, F.lit(1).cast("bigint").alias("page"))
    stops = bad.unionByName(succ).unionByName(first_missing).filter(F.col("page") >= 1) \
        .groupBy(*g).agg(F.min("page").alias("stop_page"))
    joined = rows.join(stops, g)
    before = F.col("page") < F.col("stop_page")
    at_stop = F.col("page") == F.col("stop_page")
    empty_stop = at_stop & F.coalesce(F.col("size") == 0, F.lit(False)) & F.coalesce(
        F.col("usable") | (F.col("size") == 0), F.lit(False))
    out = joined.groupBy(*g, "stop_page").agg(
        F.coalesce(F.sum(F.when(before, F.col("size"))), F.lit(0)).cast("bigint").alias("total"),
        F.max(empty_stop).alias("stop_ok_empty"))
    return out.select(*g, "stop_page", (F.col("stop_page") - 1).alias("pages_used"), "total",
                      F.coalesce("stop_ok_empty", F.lit(False)).alias("stop_ok_empty"))


def count_contributors(contributor_pages: DataFrame) -> DataFrame:
    """Contributors per repository from landed contributor list pages.

    A page is usable when its status is 200 and its body is a JSON array with
    at least one element.  Counting stops at the first missing, empty or
    unusable page; ``complete`` is true when the stop is an empty 200 page.
    Logins are not deduplicated.  The JSON length is taken before anything
    is shuffled, so only small rows cross the network.
    """
    n = F.json_array_length("body")
    small = contributor_pages.select("reponame", "page", F.struct(
        "landed_id", "status", F.when(F.col("status") == 200, n).alias("n")).alias("p"))
    # One landing per (repository, page): copies share a landed_id; a page landed again keeps its first.
    pages = small.groupBy("reponame", "page").agg(F.min("p").alias("p")).select("reponame", "page", "p.*")
    usable = (F.col("status") == 200) & F.coalesce(F.col("n") >= 1, F.lit(False))
    run = contiguous_run(pages, ["reponame"], "page", usable, F.col("n"))
    return run.select("reponame", F.col("total").alias("contributors"), "pages_used",
                      F.col("stop_ok_empty").alias("complete"))


def listed_contributors(contributor_pages: DataFrame) -> DataFrame:
    """``reponame, contributions`` of each person on a complete contributor list.

    Uses the pages that :func:`count_contributors` counts.  Entries of one id are
    added up, an entry without id is a person of its own, and missing
    contributions count as 0.
    """
    lists = count_contributors(contributor_pages).filter(F.col("complete") & (F.col("contributors") > 0)).select("reponame", "pages_used")
    entries = F.from_json("body", "array<struct<id:bigint,contributions:bigint>>")
    pages = contributor_pages.filter("status = 200").select("reponame", "page", F.struct("landed_id", entries.alias("entries")).alias("p"))
    people = pages.groupBy("reponame", "page").agg(F.min_by("p", "p.landed_id").alias("p")) \
        .join(lists, "reponame").filter(F.col("page").between(1, F.col("pages_used"))) \
        .select("reponame", "page", F.posexplode("p.entries").alias("at", "one")) \
        .select("reponame", F.col("one.id").alias("id"), F.coalesce("one.contributions", F.lit(0)).alias("contributions"),
                F.when(F.col("one.id").isNull(), F.struct("page", "at")).alias("nameless"))
    return people.groupBy("reponame", "id", "nameless").agg(F.sum("contributions").alias("contributions")).select("reponame", "contributions")
