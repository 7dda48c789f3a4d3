"""K-means resumed from saved centers ends where an uninterrupted run ends."""

import os
import tempfile

from vecframe.plans import points


def test_resume_matches_uninterrupted_run(spark, sf001):
    out = tempfile.mkdtemp(prefix="vecframe-resume-")
    full = {r["cluster"]: (r["center"], r["n"]) for r in points.kmeans_from_saved_centers(spark, sf001, out=out).collect()}
    step = os.path.join(out, "centers", "iteration=1")
    resumed = points.kmeans_from_saved_centers(spark, sf001, resume_from=step, done=1).collect()
    assert {r["cluster"]: (r["center"], r["n"]) for r in resumed} == full
