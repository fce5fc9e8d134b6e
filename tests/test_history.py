"""The monthly load against a plain Python version, in one go and month by month."""

import datetime as dt
from collections import Counter, defaultdict

from shopsight.operators.cleaning import MEAN_FILLED, MODE_FILLED
from shopsight.plans import history, sales
from shopsight.sources.tables import read_star


def _rows(df):
    return Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect())


def _expected(joined):
    months = defaultdict(list)
    for r in joined.collect():
        months[r.IngestedAt.date().replace(day=1)].append(r.asDict())
    seen, out = {c: Counter() for c in MEAN_FILLED + MODE_FILLED}, Counter()
    for month in sorted(months):
        for r in months[month]:
            for c in seen:
                seen[c].update([] if r[c] is None else [r[c]])
        fill = {c: sum(v * n for v, n in seen[c].items()) / seen[c].total() if seen[c] else None for c in MEAN_FILLED}
        fill |= {c: min(seen[c], key=lambda v, c=c: (-seen[c][v], v.encode()), default=None) for c in MODE_FILLED}
        for r in months[month]:
            row = [fill[c] if v is None and c in fill else v for c, v in r.items()] + [month]
            out[tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)] += 1
    return out


def test_each_month_is_filled_from_all_months_so_far(spark, data_root, tmp_path):
    data = f"{data_root}/odd"
    table = f"{tmp_path}/all"
    want = _expected(sales.joined_lines(spark, data))
    assert _rows(history.monthly_history_load(spark, data, table)) == want
    assert _rows(history.monthly_history_load(spark, data, table)) == want  # nothing is left to load

    tables = read_star(spark, data)
    for end in (dt.datetime(2022, 6, 1), dt.datetime(2024, 3, 1), dt.datetime(2100, 1, 1)):
        arrived = tables._replace(purchase_lines=tables.purchase_lines.where(tables.purchase_lines.IngestedAt < end))
        history.load_new_months(spark, arrived, f"{tmp_path}/steps")
    assert _rows(history.read_history(spark, f"{tmp_path}/steps")) == want
    assert len(list((tmp_path / "steps" / "lines").glob("batch=*"))) == 3
