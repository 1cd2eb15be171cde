"""Hot keys and hot groups: results stay exact when one value holds a large share of the rows.

All rows are made up by the tests.
"""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from civicdesk.operators import durations
from helpers import T0, request, requests_df


def test_a_hot_agency_gets_the_exact_median(spark):
    rng = random.Random(7)
    rows, by_agency = [], {}
    for i in range(6000):
        agency = "HOT" if i < 5000 else rng.choice(["A", "B", None])
        # Whole seconds with many repeats, zeros, and some fractions of a second.
        micros = rng.choice([0, 3_600_000_000, rng.randrange(0, 30 * 86_400) * 1_000_000 + rng.choice([0, 250_000])])
        closed = T0 + dt.timedelta(microseconds=micros)
        rows.append(request(i, closed=closed, agency=agency))
        by_agency.setdefault(agency, []).append(micros)
    df = requests_df(spark, rows).repartition(8)
    got = {r.agency: r.median_response_hours for r in durations.median_duration(df, "agency", "hours").collect()}
    for agency, values in by_agency.items():
        values.sort()
        n = len(values)
        middle = Decimal(values[(n - 1) // 2] + values[n // 2]) / 2
        want = float((middle / Decimal(3_600_000_000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[agency] == want, agency
