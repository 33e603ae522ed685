"""Replay a statement log in order, keeping every table's rows after each statement."""

from __future__ import annotations

import copy
from collections import defaultdict

STARTS = {"CREATE_TABLE", "TRUNCATE_TABLE", "CREATE_TABLE_AS_SELECT"}


class Replay:
    def __init__(self, log_rows, change_rows):
        """``log_rows``/``change_rows`` are dicts keyed by column name."""
        self.log = sorted(log_rows, key=lambda r: (r["database_name"], r["seq"]))
        self.changes = defaultdict(list)
        for c in change_rows:
            self.changes[(c["database_name"], c["seq"])].append(c)
        self.snapshots = defaultdict(list)   # database -> [(seq, tables, dropped)]
        tables, dropped, current = {}, set(), None
        for s in self.log:
            db = s["database_name"]
            if db != current:
                tables, dropped, current = {}, set(), db
            if s["execution_status"] != "SUCCESS":
                continue
            t, kind = s["table_name"], s["query_type"]
            if kind in STARTS:
                tables[t] = {}
            elif kind == "CLONE":
                tables[t] = copy.deepcopy(tables.get(s["source_table"], {}))
            elif kind == "DROP":
                dropped.add(t)
            elif kind == "UNDROP":
                dropped.discard(t)
            for c in sorted(self.changes[(db, s["seq"])], key=lambda c: c["row_id"]):
                if c["table_name"] not in tables:
                    continue            # a table never created has no rows
                rows = tables[c["table_name"]]
                if c["change_type"] == "DELETE":
                    rows.pop(c["row_id"], None)
                else:
                    rows[c["row_id"]] = (c["company_id"], c["company_name"],
                                         c["primary_ticker"], c["security_status"])
            self.snapshots[db].append((s["seq"], copy.deepcopy(tables), set(dropped)))

    def state(self, db, seq):
        """(tables, dropped) after the last counting statement of ``db`` at or before ``seq``."""
        best = ({}, set())
        for s, tables, dropped in self.snapshots[db]:
            if s <= seq:
                best = (tables, dropped)
        return best

    def live_rows(self, db, seq):
        tables, dropped = self.state(db, seq)
        return {t: rows for t, rows in tables.items() if t not in dropped}

    def end_seq(self, db):
        return max(r["seq"] for r in self.log if r["database_name"] == db)

    def databases(self):
        return sorted({r["database_name"] for r in self.log})
