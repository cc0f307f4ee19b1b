"""The command-line runner finds every job and writes a result."""

from __future__ import annotations

from tillgrid.__main__ import job_catalog, main


def test_catalog_holds_the_jobs():
    catalog = job_catalog()
    for name in ("customers_below_ratio", "top_dense_cells", "transaction_report", "stream_top_dense_cells",
                 "load_points_table", "sql_over_views", "kmeans_point_clusters", "near_point_counts",
                 "descriptions_bought_together", "selection_changes_after_feed", "ranked_densities_from_files"):
        assert name in catalog
    assert "customer_ratio_stream" not in catalog
    assert len(catalog) == 88


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    out = f"{scratch}/result"
    main(["customers_below_ratio", sf0001, "--out", out])
    assert spark.read.parquet(out).columns == ["cust_id"]
