"""Exploratory jobs over the flat repository table: profiles, cohorts, tests.

Every job reads ``repo_flat`` and composes operators; the column roles come
from :mod:`repolens.roles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.columns import day_first_text, european_number, parse_time
from repolens.operators import cohorts, histogram as hist, inference, outliers, stats, transforms
from repolens.operators.dependence import mutual_information as mi_scores
from repolens.operators.ranking import global_position
from repolens.roles import CATEGORICAL, COHORT_FLAGS, NUMERIC, TEST_FLAGS, TIME_COLUMNS
from repolens.session import shared_dir
from repolens.sources.tables import read_table


def repo_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "repo_flat")


def with_created(df: DataFrame) -> DataFrame:
    return df.withColumn("created_at", parse_time("createdAt"))


# ------------------------------------------------------------ reading and export

def parse_clean_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three time columns parsed from ISO text or epoch digits as UTC timestamps."""
    df = repo_flat(spark, base_dir)
    return df.select("repo_id", *[parse_time(c).alias(c) for c in TIME_COLUMNS])


def export_formatted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-first time text and European number style for spreadsheet users."""
    df = repo_flat(spark, base_dir)
    return df.select("repo_id", *[day_first_text(parse_time(c)).alias(c) for c in TIME_COLUMNS],
                     european_number("stargazerCount").alias("stargazerCount"),
                     european_number("diskUsage").alias("diskUsage"))


def search_scope(spark: SparkSession, base_dir: str, created_from: str = "2018-01-01",
                 created_to: str | None = None) -> DataFrame:
    """Public repositories with a primary language created inside the date range."""
    df = with_created(repo_flat(spark, base_dir))
    day = F.to_date("created_at")
    cond = (F.col("isPrivate") == F.lit(False)) & F.col("primaryLanguage_name").isNotNull() & \
        (day >= F.lit(created_from).cast("date"))
    if created_to:
        cond = cond & (day <= F.lit(created_to).cast("date"))
    return df.filter(cond).select("repo_id", "reponame", "created_at")


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` earliest-created repositories (a top-k, not a full sort)."""
    df = with_created(repo_flat(spark, base_dir))
    return df.select("repo_id", "reponame", "created_at") \
        .orderBy(F.col("created_at").asc_nulls_last(), "repo_id").limit(n)


def creation_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct creation years, ascending."""
    df = with_created(repo_flat(spark, base_dir))
    return df.filter(F.col("created_at").isNotNull()).select(F.year("created_at").cast("int").alias("year")) \
        .distinct().orderBy("year")


# ------------------------------------------------------------ profiles

def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, type and non-null count of every column."""
    return stats.table_profile(repo_flat(spark, base_dir))


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column."""
    return stats.describe(repo_flat(spark, base_dir), NUMERIC)


def exact_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated quartiles of each numeric column."""
    return stats.quantile_table(repo_flat(spark, base_dir), NUMERIC)


def approx_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles from a bounded sketch, within 0.01% rank error."""
    return stats.quantile_table(repo_flat(spark, base_dir), NUMERIC, approx=True, accuracy=10000)


def constant_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns holding at most one distinct non-null value."""
    return stats.constant_columns(repo_flat(spark, base_dir))


def iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, IQR and fences of each numeric column for k = 1.5 and 3."""
    return stats.iqr_fences(repo_flat(spark, base_dir), NUMERIC, (1.5, 3.0))


# ------------------------------------------------------------ cohorts and shares

CAP = 100


def at_cap():
    return F.col("contributors") == CAP


def below_cap():
    return F.col("contributors") < CAP


def value_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """At-cap (100 contributors) and below-cap cohorts."""
    return cohorts.value_cohorts(repo_flat(spark, base_dir), "contributors", CAP).select("repo_id", "cohort")


def quantile_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohorts above and at-or-below the third quartile of contributors."""
    return cohorts.quantile_cohorts(repo_flat(spark, base_dir), "contributors", 0.75) \
        .select("repo_id", "cohort", "q3")


def cap_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of repositories at the cap and above the third quartile."""
    df = repo_flat(spark, base_dir)
    q3 = stats.fit_quantiles(df, ["contributors"], (0.75,))["contributors"][0]
    above = F.col("contributors") > F.lit(q3) if q3 is not None else F.lit(False)
    return cohorts.share_where(df, [("eq_100", float(CAP), at_cap()), ("gt_q3", q3, above)])


def flag_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """True and false shares of ten flags in the at-cap and below-cap cohorts."""
    df = repo_flat(spark, base_dir)
    return cohorts.flag_frequencies(df, COHORT_FLAGS, cohorts.value_cohort("contributors", CAP),
                                    ["eq_100", "lt_100"])


def cohort_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes and shares of the two contributor cohorts and whether they are imbalanced."""
    df = repo_flat(spark, base_dir)
    return cohorts.cohort_balance(df, cohorts.value_cohort("contributors", CAP), "eq_100", "lt_100")


def histogram(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    """40-bin histograms of contributors, all repositories and above the third quartile."""
    df = repo_flat(spark, base_dir)
    q3 = stats.fit_quantiles(df, ["contributors"], (0.75,))["contributors"][0]
    above = F.col("contributors") > F.lit(q3) if q3 is not None else F.lit(False)
    return hist.histogram(df, "contributors", bins,
                          [("all", F.col("contributors").isNotNull()), ("gt_q3", above)])


def adaptive_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Square-root-of-n bins per numeric column, log-spaced when all values are positive."""
    return hist.adaptive_histogram(repo_flat(spark, base_dir), NUMERIC)


def density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of each numeric column on 200 points."""
    return hist.density_curve(repo_flat(spark, base_dir), NUMERIC, 200)


# ------------------------------------------------------------ outliers

def outlier_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table with an ``extreme`` flag: above any k = 3 upper fence."""
    return outliers.split_extremes(repo_flat(spark, base_dir), NUMERIC, 3.0)


def outlier_split_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """``repo_id, extreme`` for every row."""
    return outlier_split(spark, base_dir).select("repo_id", "extreme")


def trim_sequential(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survivors of column-by-column k = 3 trimming."""
    kept, _ = outliers.trim_sequential(repo_flat(spark, base_dir), NUMERIC, 3.0)
    return kept.select("repo_id")


def extreme_in_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows above the sequential upper fence in all 13 numeric columns."""
    df = repo_flat(spark, base_dir)
    _, fences = outliers.trim_sequential(df, NUMERIC, 3.0)
    return outliers.extreme_in_all(df, fences, NUMERIC).select("repo_id")


def fence_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories within the k = 1.5 contributor fences, or above them."""
    return outliers.fence_cohorts(repo_flat(spark, base_dir), "contributors", 1.5).select("repo_id", "cohort")


def outlier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows outside either k = 1.5 contributor fence, and the rest."""
    return outliers.outlier_counts(repo_flat(spark, base_dir), "contributors", 1.5)


# ------------------------------------------------------------ transforms and dependence

def box_cox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised Box-Cox values of each numeric column, lambda by maximum likelihood."""
    return transforms.box_cox_long(repo_flat(spark, base_dir), "repo_id", NUMERIC)


def uniform_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width codes 0..4 per numeric column, as a long table."""
    df = repo_flat(spark, base_dir).select("repo_id", *NUMERIC)
    coded = transforms.uniform_bins(df, NUMERIC, 5)
    return coded.select("repo_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("int").alias("code")) for c in NUMERIC])))


def factorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted integer codes of the license name, null as -1."""
    df = repo_flat(spark, base_dir).select("repo_id", "licenseInfo_name")
    return transforms.factorize(df, "licenseInfo_name").select("repo_id", "code")


def mutual_information(spark: SparkSession, base_dir: str) -> DataFrame:
    """MI between 20 categorical and 13 raw numeric columns on the trimmed table."""
    kept, _ = outliers.trim_sequential(repo_flat(spark, base_dir), NUMERIC, 3.0)
    return mi_scores(kept, CATEGORICAL, NUMERIC)


def binned_mutual_information(spark: SparkSession, base_dir: str) -> DataFrame:
    """MI between categorical columns and Box-Cox, five-bin codes of the non-extreme rows."""
    rest = outlier_split(spark, base_dir).filter(~F.col("extreme")).drop("extreme")
    fits = transforms.fit_box_cox(rest, NUMERIC)
    transformed = rest.select(*CATEGORICAL, *[
        (transforms.box_cox_column(c, fits[c]) if c in fits else F.col(c).cast("double")).alias(c)
        for c in NUMERIC])
    # Materialised once: the transform feeds several branches of the contingency aggregate,
    # and recomputing it would evaluate every Box-Cox expression again in each.
    shared_dir(spark)
    coded = transforms.uniform_bins(transformed, NUMERIC, 5).checkpoint()
    return mi_scores(coded, CATEGORICAL, NUMERIC)


# ------------------------------------------------------------ hypothesis tests

def proportion_ztest(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-tests of ten flags between the at-cap and below-cap cohorts."""
    return inference.proportion_ztest(repo_flat(spark, base_dir), COHORT_FLAGS, at_cap(), below_cap())


def mann_whitney(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mann-Whitney U tests of eight flags (as 0/1) between the contributor cohorts."""
    df = repo_flat(spark, base_dir)
    as_num = df.select("contributors", *[F.coalesce(F.col(f), F.lit(False)).cast("int").alias(f)
                                         for f in TEST_FLAGS])
    group = F.when(at_cap(), F.lit(1)).when(below_cap(), F.lit(2))
    return inference.mann_whitney(as_num, TEST_FLAGS, group)


def _hash_sample(df: DataFrame, m: int, seed: int) -> DataFrame:
    """The ``m`` rows with the smallest ``md5('<seed>:<repo_id>')``, ties by id."""
    keyed = df.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("repo_id").cast("string"))))
    return global_position(keyed, ["_h", "repo_id"], out="_pos").filter(F.col("_pos") < m).drop("_h", "_pos")


def sampled_ztest(spark: SparkSession, base_dir: str, seed: int = 42, k: float = 1.5,
                  balance: str = "upper") -> DataFrame:
    """z-tests of eight flags: a size-matched hash sample of contributor outliers vs the rest.

    The sample takes the rows of the upper cohort with the smallest
    ``md5('<seed>:<id>')``; it is reproducible and exactly sized, which
    ``DataFrame.sample`` is not.  With ``balance="both"`` the other cohort is
    cut to the same size the same way.
    """
    df = repo_flat(spark, base_dir)
    _, _, _, upper = stats.fit_fences(df, ["contributors"], k)["contributors"]
    if upper is None:
        above_c = rest_c = F.lit(False)
    else:
        above_c = F.col("contributors") > F.lit(float(upper))
        rest_c = F.col("contributors") <= F.lit(float(upper))
    sizes = df.agg(F.count_if(above_c).alias("a"), F.count_if(rest_c).alias("r")).first()
    m = min(sizes["a"], sizes["r"])
    above = df.filter(above_c)
    if m < sizes["a"]:
        above = _hash_sample(above, m, seed)
    rest = df.filter(rest_c)
    if balance == "both" and m < sizes["r"]:
        rest = _hash_sample(rest, m, seed)
    sample = above.select(F.lit(1).alias("_g"), *TEST_FLAGS)
    rest = rest.select(F.lit(2).alias("_g"), *TEST_FLAGS)
    both = sample.unionByName(rest)
    return inference.proportion_ztest(both, TEST_FLAGS, F.col("_g") == 1, F.col("_g") == 2)
