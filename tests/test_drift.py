from waveshape.plans import frame_queries


def test_labels_change_only_between_different_codebooks(spark, small):
    usage = {r.cluster: r.n_frames for r in frame_queries.codebook_usage(spark, small).collect() if r.n_frames}
    same = frame_queries.codebook_drift(spark, small, new="ecg32-v1").collect()
    assert sum(r.n_changed for r in same if r.old_cluster != 203) == 0
    newer = frame_queries.codebook_drift(spark, small).collect()
    assert {r.old_cluster: r.n_frames for r in newer} == usage
    total = sum(r.n_changed for r in newer) / sum(usage.values())
    assert 0 < total < 1 and all(abs(r.total_share - total) < 1e-12 for r in newer)
