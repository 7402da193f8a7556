from __future__ import annotations

from tillroll.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"product_revenue", "customer_spend_rank", "price_change_audit_stream", "load_retail_tables", "customer_spend_deciles"} <= set(listed)
    assert set(listed) == set(available_jobs())


def test_cli_writes_a_result(spark, data_dir, scratch):
    out = f"{scratch}/revenue"
    assert main(["product_revenue", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_dir}/sf0.001/products.parquet").join(
        spark.read.parquet(f"{data_dir}/sf0.001/departments.parquet"), "dept_id"
    ).count()
