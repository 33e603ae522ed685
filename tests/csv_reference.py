"""A character-by-character CSV parser used to check the column-expression one."""

from __future__ import annotations

import json
import re

COLUMNS = 12


def split(line: str):
    """Fields of a line (None for empty), or None when the quoting is bad."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                break
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j, buf = i, []
            while j < n and line[j] != ",":
                if line[j] == "\\" and j + 1 < n:
                    buf.append(line[j + 1])
                    j += 2
                    continue
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                break
            i = j + 1
    return [f if f != "" else None for f in fields]


def compact(text: str):
    """(text without white space outside strings, is it JSON)."""
    try:
        json.loads(text)
    except ValueError:
        return None, False
    out, quoted, escaped = [], False, False
    for ch in text:
        if quoted or ch not in " \t\r\n":
            out.append(ch)
        if escaped:
            escaped = False
        elif ch == "\\":
            escaped = True
        elif ch == '"':
            quoted = not quoted
    return "".join(out), True


def load(rows, pattern: str = ".*csv.*"):
    """(loaded, rejected) for (file_name, line_no, line) rows."""
    loaded, rejected = [], []
    for file_name, line_no, line in rows:
        if not re.fullmatch(pattern, file_name) or line_no == 1 or line == "":
            continue
        fields = split(line)
        if fields is None:
            rejected.append((file_name, line_no, line, "bad quoting"))
            continue
        fields = (fields + [None] * COLUMNS)[:COLUMNS]
        bad = False
        for k in (9, 10, 11):
            if fields[k] is not None:
                fields[k], ok = compact(fields[k])
                bad = bad or not ok
        if bad:
            rejected.append((file_name, line_no, line, "invalid json"))
        else:
            loaded.append((file_name, line_no, *fields))
    return loaded, rejected
