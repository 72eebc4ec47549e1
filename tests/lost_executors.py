"""Simulate executor loss in a local Spark session."""


def assert_survives_executor_loss(spark, build_query):
    """Assert that ``build_query()`` returns the same rows after losing half its shuffle outputs.

    Run the query, unregister every other map output and rerun the same plan. Spark recomputes only
    the missing outputs and combines them with the remaining ones, as it does after executor loss.
    Rows are dropped or duplicated if a retried task assigns them to different partitions.
    """
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    shuffle_server_id = sc.env().blockManager().shuffleServerId()
    first_shuffle_id = sc.newShuffleId()
    result_df = build_query()
    expected = sorted(result_df.collect(), key=repr)
    shuffle_ids = range(first_shuffle_id, sc.newShuffleId())

    for shuffle_id in filter(tracker.containsShuffle, shuffle_ids):
        status = tracker.shuffleStatuses().get(shuffle_id)
        # A shuffle upstream of a checkpoint can be cleaned up at any time.
        if status.isDefined():
            for map_index in range(0, len(status.get().mapStatuses()), 2):
                status.get().removeMapOutput(map_index, shuffle_server_id)
    tracker.incrementEpoch()
    remaining_outputs = {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in shuffle_ids
    }

    assert (
        sorted(result_df.collect(), key=repr) == expected
    ), "the retry gave other rows"
    recomputed = any(
        tracker.getNumAvailableOutputs(shuffle_id) > remaining_outputs[shuffle_id]
        for shuffle_id in shuffle_ids
    )
    assert expected and recomputed, "nothing had to be recomputed"
