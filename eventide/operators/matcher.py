"""General row-pattern matching per key (MATCH_RECOGNIZE-style).

A pattern is a sequence of variables with quantifiers; each variable has a
predicate over the current row and the match so far (physical previous row,
first/last rows of a variable, counts). Matching is strict (adjacent rows),
leftmost, greedy or reluctant per variable, with backtracking. A key's rows
stream through a buffer that only holds rows a match starting at the oldest
buffered row could still reach (all of the key's, unless `within` or `max_rows`
bounds a match).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.folds import Processor, keyed_fold

INF = float("inf")


@dataclass
class Var:
    name: str
    lo: int = 1
    hi: float = 1
    greedy: bool = True


def one(name):
    return Var(name, 1, 1)


def one_or_more(name, greedy=True):
    return Var(name, 1, INF, greedy)


def zero_or_more(name, greedy=True):
    return Var(name, 0, INF, greedy)


def optional(name):
    return Var(name, 0, 1)


def times(name, lo, hi=None, greedy=True):
    return Var(name, lo, lo if hi is None else hi, greedy)


@dataclass
class Match:
    """Rows of a (partial) match and the variable each row was classified as."""
    rows: list = field(default_factory=list)
    labels: list = field(default_factory=list)

    def rows_of(self, var):
        return [r for r, v in zip(self.rows, self.labels) if v == var]

    def first(self, var):
        xs = self.rows_of(var)
        return xs[0] if xs else None

    def last(self, var):
        xs = self.rows_of(var)
        return xs[-1] if xs else None

    def prev(self, row=None):
        """The physical previous row of the one being tested (None at the key's start)."""
        return self._prev


def match_at(rows: list, start: int, pattern: list[Var], define: dict[str, Callable], before,
             within: int | None, time_col: str, max_rows: int | None = None) -> Match | None:
    """Leftmost match starting exactly at rows[start], or None."""
    t0 = rows[start][time_col]

    def ok(var, i, m):
        if within is not None and rows[i][time_col] - t0 > within:
            return False
        if max_rows is not None and i - start >= max_rows:
            return False
        m._prev = rows[i - 1] if i > 0 else before
        cond = define.get(var)
        return True if cond is None else bool(cond(rows[i], m))

    def rec(pi, i, m):
        if pi == len(pattern):
            return m
        v = pattern[pi]
        ext = Match(list(m.rows), list(m.labels))
        taken, j = 0, i
        # Extend the variable row by row while its predicate holds (up to hi).
        while taken < v.hi and j < len(rows) and ok(v.name, j, ext):
            ext.rows.append(rows[j])
            ext.labels.append(v.name)
            taken, j = taken + 1, j + 1
        counts = range(taken, v.lo - 1, -1) if v.greedy else range(v.lo, taken + 1)
        for c in counts:
            cand = Match(ext.rows[:len(m.rows) + c], ext.labels[:len(m.labels) + c])
            res = rec(pi + 1, i + c, cand)
            if res is not None:
                return res
        return None

    return rec(0, start, Match())


class _Matcher(Processor):
    def __init__(self, key, pattern, define, measures, skip, within, max_rows, time_col, rows_per_match):
        self.key, self.pattern, self.define, self.measures = key, pattern, define, measures
        self.skip, self.within, self.max_rows, self.time_col = skip, within, max_rows, time_col
        self.rows_per_match = rows_per_match
        self.buf: list = []
        self.before = None  # the row just before the buffer
        self.n = 0

    def _emit(self, m: Match):
        self.n += 1
        base = {self.key: m.rows[0]["_k"], "match_number": self.n}
        if self.rows_per_match == "all":
            return [{**base, **r, "classifier": lab} for r, lab in zip(m.rows, m.labels)]
        return [{**base, **{k: f(m) for k, f in self.measures.items()}}]

    def _drop(self, n):
        if n > 0:
            self.before = self.buf[n - 1]
            del self.buf[:n]

    def _try_front(self, final: bool):
        out = []
        while self.buf:
            horizon_ok = final or (
                (self.within is not None and self.buf[-1][self.time_col] - self.buf[0][self.time_col] > self.within)
                or (self.max_rows is not None and len(self.buf) > self.max_rows))
            if not horizon_ok:
                break
            m = match_at(self.buf, 0, self.pattern, self.define, self.before, self.within, self.time_col,
                         self.max_rows)
            if m is None or not m.rows:
                self._drop(1)
                continue
            out.extend(self._emit(m))
            self._drop(len(m.rows) if self.skip == "past_last" else 1)
        return out

    def process(self, row):
        self.buf.append(row)
        return self._try_front(False)

    def finish(self):
        return self._try_front(True)


def match_recognize(df: DataFrame, key: str, order: list[str], pattern: list[Var], define: dict[str, Callable],
                    measures: dict[str, Callable[[Match], object]], measure_schema: str, skip: str = "past_last",
                    within_us: int | None = None, max_rows: int | None = None, time_col: str | None = None,
                    rows_per_match: str = "one", segment: str | None = None) -> DataFrame:
    """Find pattern matches per key in `order`.

    skip: "past_last" (resume after the match) or "next_row" (resume after its
    first row). within_us (on time_col, epoch microseconds) or max_rows bound a
    match and so the buffer; without them a key's rows are all held, or those of one
    `segment`: a column that numbers stretches of a key which no match crosses. Segments are
    matched in parallel, and match_number counts within each. With rows_per_match
    "one" the output is key, match_number and the measures; "all" returns each
    matched row with its classifier.
    """
    d = df.withColumn("_k", F.col(key))
    tcol = time_col or "_t0"
    if time_col is None:
        d = d.withColumn("_t0", F.unix_micros(F.col(order[0])))
    if rows_per_match == "all":
        schema = f"{key} {dict(df.dtypes)[key]}, match_number bigint, classifier string, " + ", ".join(
            f"`{c}` {t}" for c, t in d.dtypes if c != key)
    else:
        schema = f"{key} {dict(df.dtypes)[key]}, match_number bigint, {measure_schema}"

    def proc(k):
        return _Matcher(key, pattern, define, measures, skip, within_us, max_rows, tcol, rows_per_match)

    out = keyed_fold(d, ["_k", *([segment] if segment else [])], [*order], proc, schema)
    return out.drop("_k", "_t0") if rows_per_match == "all" else out
