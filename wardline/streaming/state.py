"""State functions run on executors by ``applyInPandasWithState``, one call per block of stays.

A block holds the stays whose ids share all but the last three digits, so one call, and one state, serves up to a thousand
stays. A state holds parallel lists, one entry per stay.

This module depends only on pandas, so the functions are shipped to executors
by value and need no installed package there.
"""

from __future__ import annotations

import pandas as pd

CHANGE_COLUMNS = ["admission_id", "seq", "event_id", "old_status", "new_status", "changed_by", "changed_at"]
DELTA_COLUMNS = ["admission_id", "status", "delta"]
LAST_COLUMNS = ["admission_id", "seq", "status"]
CURRENT_COLUMNS = ["admission_id", "seq", "received_at", "event_id", "status"]


def _with_known(new, state, columns):
    """The arrived versions and those in the state, as ``_known``, which come first."""
    new = new.assign(_known=False)
    if not state.exists:
        return new
    known = pd.DataFrame(dict(zip(columns, state.get)))
    # columns that the state doesn't hold aren't read from its rows; zeros keep whole numbers whole
    known = known.assign(_known=True, **{c: 0 for c in ("event_id", "received_at") if c not in columns})
    return pd.concat([known, new], ignore_index=True)


def _remember(state, rows, columns):
    state.update(tuple(rows[c].tolist() for c in columns))


def status_changes(key, batches, state):
    """Per stay: versions in arrival order; a version is stale when an equal or higher seq was
    kept before it; a kept version emits a change when its status differs from the previous
    kept one. State: the highest kept seq and its status, kept without timeout."""
    new = pd.concat(list(batches), ignore_index=True).sort_values(["received_at", "event_id"], kind="stable")
    rows = _with_known(new, state, LAST_COLUMNS)
    highest = rows.groupby("admission_id")["seq"].cummax()
    before = highest.groupby(rows["admission_id"]).shift()
    kept = rows[before.isna() | (rows["seq"] > before)]
    kept = kept.assign(old_status=kept.groupby("admission_id")["status"].shift(), new_status=kept["status"])
    _remember(state, kept.drop_duplicates("admission_id", keep="last"), LAST_COLUMNS)
    yield kept.loc[kept["old_status"].notna() & (kept["old_status"] != kept["new_status"]), CHANGE_COLUMNS]


def current_status_deltas(key, batches, state):
    """Per stay: the current version is the highest (seq, arrival, event id) with a status;
    when the current status changes, emit -1 for the old status and +1 for the new one."""
    rows = _with_known(pd.concat(list(batches), ignore_index=True), state, CURRENT_COLUMNS)
    old = rows[rows["_known"]]
    top = rows.sort_values(["seq", "received_at", "event_id"]).drop_duplicates("admission_id", keep="last")
    _remember(state, top, CURRENT_COLUMNS)
    both = top.merge(old[["admission_id", "status"]], on="admission_id", how="left", suffixes=("", "_before"))
    both = both[both["status"] != both["status_before"]]
    left = both[both["status_before"].notna()]
    yield pd.concat([left[["admission_id"]].assign(status=left["status_before"], delta=-1),
                     both[["admission_id", "status"]].assign(delta=1)])[DELTA_COLUMNS]
