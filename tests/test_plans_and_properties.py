"""Physical-plan checks and randomized properties of the fold."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings, strategies as st

from tests.builders import MEMBER, records
from tidemirror.operators.state import latest_state, newest_per_key
from tidemirror.plans import common as c


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


# Made-up member changes: ids from a small range (one hot), random types, dirty values.
_change = st.tuples(
    st.sampled_from([10, 10, 10, 11, 12, "13", " 14 ", "x", None]),
    st.sampled_from(["INSERT", "UPDATE", "DELETE", "TRUNCATE"]),
    st.one_of(st.none(), st.text(alphabet="ab é\\\"", max_size=4)),
    st.integers(min_value=0, max_value=2),
)


def _fold(items):
    state = {}
    for (i, typ, name, part), off in sorted(((it, off) for it, off in items), key=lambda x: (x[1], x[0][3])):
        if typ not in ("INSERT", "UPDATE", "DELETE"):
            continue
        try:
            key = int(str(i).strip()) if i is not None else None
        except ValueError:
            key = None
        if key is None:
            continue
        if typ == "DELETE":
            state.pop(key, None)
        else:
            state[key] = name
    return state


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_change, min_size=1, max_size=40), st.randoms(use_true_random=False))
def test_fold_equals_dictionary_fold_under_reordering_copies_and_batches(spark, changes, rnd):
    items = [(ch, off) for off, ch in enumerate(changes)]
    rows = []
    for (i, typ, name, part), off in items:
        payload = json.dumps({"type": typ, "database": "shop", "table": "member",
                              "data": [{"id": i, "name": name}]})
        rows.append((payload, off, "ods.shop", part))
    shuffled = rows + rnd.sample(rows, min(5, len(rows)))
    rnd.shuffle(shuffled)
    want = _fold(items)
    ch = c.changes(records(spark, shuffled), MEMBER)
    got = {r["id"]: r["name"] for r in latest_state(ch, ["id"], MEMBER.value_columns).collect()}
    assert got == want
    cut = rnd.randint(0, len(shuffled))
    parts = [newest_per_key(c.changes(records(spark, b), MEMBER), ["id"], MEMBER.value_columns)
             for b in (shuffled[:cut], shuffled[cut:]) if b]
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    got2 = {r["id"]: r["name"] for r in latest_state(merged, ["id"], MEMBER.value_columns).collect()}
    assert got2 == want
