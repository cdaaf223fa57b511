"""The history of attractions and the list of moved bookings against plain loops over the forms."""

import pytest

from compare import assert_same_rows, spark_rows
from parkline.operators import history
from parkline.sources.tables import read_table
from test_changes_brute_force import attraction_error, int_value, time_value


def table(spark, folder, name):
    return read_table(spark, folder, name)


def rows(frame):
    return [r.asDict() for r in frame.collect()]


@pytest.mark.parametrize("few_sessions", [False, True])
def test_attraction_history(spark, sf_dir, few_sessions):
    forms, attractions, sessions = (table(spark, sf_dir, n) for n in ("attraction_forms", "attractions", "sessions"))
    if few_sessions:  # so that deletions take place, some of them at the time of an edit
        sessions = sessions.where("id % 40 = 0")
        forms = forms.selectExpr("request_id", "date_trunc('week', ts)::timestamp_ntz AS ts", "action", "attraction_id", "name", "description", "availability", "max_seats")
    used = {r["attraction_id"] for r in rows(sessions)}
    now = {r["id"]: (r["name"], r["description"], r["availability"], r["max_seats"]) for r in rows(attractions)}
    seen = {i: [(None, state)] for i, state in now.items()}
    expected = []
    for f in sorted(rows(forms), key=lambda f: (f["ts"], f["request_id"])):
        i = f["attraction_id"]
        new = (f["name"], f["description"], f["availability"] == "True", int_value(f["max_seats"]))
        good = not attraction_error(f["name"], f["max_seats"]) and len(f["name"]) <= 100 and len(f["description"] or "") <= 255
        if f["action"] == "create" and good:
            expected.append(("created", f["request_id"], 1, f["ts"], None, *new))
        elif f["action"] == "edit" and good and now.get(i) or f["action"] == "delete" and now.get(i) and i not in used:
            now[i] = new if f["action"] == "edit" else None
            if seen[i][-1][0] == f["ts"]:
                seen[i].pop()
            seen[i].append((f["ts"], now[i]))
    for i, steps in seen.items():
        steps = [s for k, s in enumerate(steps) if k == 0 or s[1] != steps[k - 1][1]]
        for k, (start, state) in enumerate(steps):
            if state:
                expected.append(("existing", i, k + 1, start, steps[k + 1][0] if k + 1 < len(steps) else None, *state))
    assert_same_rows(spark_rows(history.attraction_history(forms, attractions, sessions)), expected)
    assert not few_sessions or None in now.values()


def test_rescheduled_bookings(spark, sf_dir):
    names = ("session_forms", "sessions", "attractions", "bookings", "accounts")
    frames = [table(spark, sf_dir, n) for n in names]
    forms, sessions, attractions, bookings, accounts = map(rows, frames)
    old = {s["id"]: (s["start_time"], s["attraction_id"]) for s in sessions}
    new, known = dict(old), {a["id"] for a in attractions}
    for f in sorted(forms, key=lambda f: (f["ts"], f["request_id"])):
        sid, aid, start = f["session_id"], int_value(f["attraction_id"]), time_value(f["start_time"])
        whole = f["action"] == "post"
        if f["action"] not in ("post", "patch") or sid not in new:
            continue
        if (whole or f["attraction_id"] is not None) and aid not in known or (whole or f["start_time"] is not None) and start is None:
            continue
        if (whole or f["available_spots"] is not None) and int_value(f["available_spots"]) is None:
            continue
        if not whole and f["duration"] is not None and int_value(f["duration"]) is None:
            continue
        new[sid] = (start or new[sid][0], aid if aid is not None else new[sid][1])
    mail = {a["id"]: a["email"] for a in accounts}
    expected = [(b["id"], b["user_id"], mail.get(b["user_id"]), b["session_id"], old[b["session_id"]][0], new[b["session_id"]][0],
                 old[b["session_id"]][1], new[b["session_id"]][1])
                for b in bookings if (b["status"] or "").strip(" ").lower() != "cancelled" and b["session_id"] in old and old[b["session_id"]] != new[b["session_id"]]]
    assert expected
    assert_same_rows(spark_rows(history.rescheduled_bookings(*frames)), expected)
