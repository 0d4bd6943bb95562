"""Every job accepts tables with no rows and answers with the right shape."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from repolens.plans import archive, explore, harvest, models, timeline


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    out = tmp_path_factory.mktemp("empty-tables")
    for path in glob.glob(os.path.join(data_dir, "sf0.001", "*.parquet")):
        pq.write_table(pq.read_table(path).slice(0, 0), os.path.join(out, os.path.basename(path)))
    return str(out)


NO_ROWS = [archive.small_teams_per_year, harvest.harvest_new_records, harvest.count_contributors,
           harvest.contributor_stats, harvest.yearly_contributor_sample, explore.histogram, explore.box_cox,
           explore.trim_sequential, explore.mutual_information, explore.factorize, timeline.monthly_counts,
           timeline.seasonal_decompose, timeline.series_summary, models.final_clustering, models.dbscan,
           models.agglomerative]


@pytest.mark.parametrize("job", NO_ROWS, ids=lambda f: f.__name__)
def test_no_rows_in_no_rows_out(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_single_row_answers_on_empty_tables(spark, empty_dir):
    span = timeline.series_span(spark, empty_dir).first()
    assert (span.first_year, span.last_year, span.total) == (None, None, 0)
    assert models.cluster_count(spark, empty_dir).first().n_clusters == 0
    assert models.silhouette(spark, empty_dir).first().silhouette is None
    profile = explore.table_profile(spark, empty_dir).collect()
    assert profile and all(r.rows == 0 and r.non_null == 0 for r in profile)
    assert all(r.is_constant for r in explore.constant_columns(spark, empty_dir).collect())
    balance = explore.cohort_balance(spark, empty_dir).first()
    assert (balance.n1, balance.n2, balance.pct1, balance.imbalanced) == (0, 0, 0.0, False)
    assert all(r.z_statistic is None and not r.significant for r in explore.proportion_ztest(spark, empty_dir).collect())
    assert [r.wcss for r in models.elbow_curve(spark, empty_dir).collect()] == [0.0] * 5
