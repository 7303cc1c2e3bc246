"""The abandoned-cart stream on small arriving files, with restarts and repeated batches."""

from __future__ import annotations

import pytest

from tests.test_streaming import BEHAVIOR_ARROW, land
from trendlens.streaming import jobs

DAY = 1_772_496_000


def rows(*events, file_no=0):
    return [(user, item, 1, behavior, ts, file_no) for user, item, behavior, ts in events]


FILES = [
    rows((1, 10, "cart", DAY), (1, 10, "cart", DAY), (1, 11, "cart", DAY), (1, 12, "cart", DAY + 5), (2, 10, "buy", DAY + 9)),
    rows((1, 10, "cart", DAY + 50), (1, None, "cart", DAY), (1, 11, "buy", DAY + 86_400), (1, 13, "Cart", DAY + 60)),
    rows((1, 12, "buy", DAY + 86_406), (3, 10, "pv", DAY + 90_000), (4, 10, "cart", DAY + 90_000), (4, 10, "cart", None)),
    rows((4, 10, "buy", DAY + 90_000), (5, 10, "cart", DAY + 90_001), (5, 10, "buy", DAY + 90_000)),
]
ABANDONED = {(1, 10, DAY), (1, 10, DAY + 50), (1, 12, DAY + 5), (5, 10, DAY + 90_001)}


def read(spark, work):
    found = [(r.user_id, r.item_id, int(r.cart_time.timestamp())) for r in
             jobs.read_output(spark, work, "abandoned_carts", jobs.ABANDONED_CARTS).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("cut", [1, 3])
def test_each_abandoned_cart_comes_once_also_after_a_restart(spark, tmp_folder, cut):
    landing, work = tmp_folder + "/landing", tmp_folder + "/job"

    def run(end):
        queries = jobs.start_abandoned_carts(spark, landing, work, files_per_trigger=1, poll="0 seconds")
        jobs.run_available(queries)
        if end:
            jobs.end_input(spark, work, "parquet")
            jobs.run_available(queries)
        jobs.stop(queries)

    land(landing, FILES[:cut], BEHAVIOR_ARROW)
    run(end=False)
    early = read(spark, work)
    assert early == (ABANDONED - {(5, 10, DAY + 90_001)} if cut == 3 else set())
    land(landing, FILES[cut:], BEHAVIOR_ARROW, start=cut)
    run(end=True)
    assert read(spark, work) == ABANDONED
