"""The collection run writes every dataset, agrees with the single jobs, and validates."""

import json
import os

from capsight.config import ProfileConfig
from capsight.plans import bundle, jobs
from capsight.session import run_folder
from capsight.sources.exports import read_export, write_table


def test_bundle_matches_single_jobs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = run_folder(spark, "bundle-test")
    manifest = {r["dataset"]: r for r in bundle.profile_bundle(spark, root, out, ProfileConfig()).collect()}
    assert all(r["status"] == "written" for r in manifest.values())
    for name in ("reads_by_table", "latency_profile", "failure_profile", "slow_queries", "range_distribution",
                 "table_stats", "server_gauges"):
        assert manifest[name]["rows"] == getattr(jobs, name)(spark, root).count(), name
    with open(os.path.join(out, bundle.MANIFEST)) as f:
        assert {e["dataset"] for e in json.load(f)} == set(manifest)
    assert os.path.isdir(os.path.join(out, bundle.VALIDATION_DIR, "export_file_status.tsv"))
