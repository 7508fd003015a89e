"""Find and repair broken conversations with as few edits as possible.

A good conversation is an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted, each
at a price. For every conversation a depth-first branch-and-bound search finds the
cheapest edits: it abandons a prefix when its cost and a lower bound for the rest
reach the best repair so far, or when an earlier prefix came to the same turn in
the same state for no more.

Only one letter for each turn goes to the search. Texts stay where they are until
the repaired conversation is put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.prefix_sums import materialize
from quarry.operators.ranking import with_position

KEEP, RENAME, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5

EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_NEEDS = "uuau"
_STATE_AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
_FOLLOWS = {("s", "u"), ("u", "a"), ("a", "u")}
_ROLES = {b"u": "user", b"a": "assistant"}

#: One letter tells a turn's role (system, user, assistant, other) and whether it is sound, unfinished or must go.
_SOUND, _UNFINISHED, _MUST_GO = "suao", "SUAO", "0123"
_INITIALS = str.maketrans(_UNFINISHED + _MUST_GO, _SOUND * 2)

_CHUNK = 1_000
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_ENDS_WELL = r"[.!?][\x20\x09-\x0D]*\z"


def _moves(letter: str, state: int) -> list[tuple[str, int, int, int]]:
    """(edit and role, turns used, state after, cost), in the order of the edits' initials. No letter: past the end."""
    need = _NEEDS[state]
    inserted = [("I" + need, 0, _STATE_AFTER[need], INSERT)]
    if not letter:
        return inserted
    moves = [("D-", 1, state, DELETE), *inserted]
    role = letter.translate(_INITIALS)
    if letter not in _MUST_GO:
        extra = UNFINISHED if letter in _UNFINISHED else 0
        if role == need or (role == "s" and state == EMPTY):
            moves.append(("K" + role, 1, _STATE_AFTER[role], KEEP + extra))
        if role != need:
            moves.append(("R" + need, 1, _STATE_AFTER[need], RENAME + extra))
    return moves


_MOVES = {letter: [_moves(letter, state) for state in range(4)] for letter in ["", *_SOUND, *_UNFINISHED, *_MUST_GO]}


def _suffix_bounds(turns: str) -> list[list[int]]:
    """``bounds[i][state]``: what the turns from i on cost at least. The last pair may stay open, so it can be too low."""
    after = [0, 0, 0, 0]
    bounds = [after]
    for letter in reversed(turns):
        used = [min(cost + after[then] for _, turn, then, cost in moves if turn) for moves in _MOVES[letter]]
        after = [min(used[state], INSERT + used[_STATE_AFTER[_NEEDS[state]]]) for state in range(4)]
        bounds.append(after)
    return bounds[::-1]


def _first_cost(turns: str, bounds: list[list[int]]) -> int:
    """The cost of a repair found by always taking the edit that looks best."""
    row, state, total = 0, EMPTY, 0
    while row < len(turns) or state not in (EMPTY, AFTER_ASSISTANT):
        letter = turns[row] if row < len(turns) else ""
        _, used, state, cost = min(_MOVES[letter][state], key=lambda m: (m[3] + bounds[row + m[1]][m[2]], -m[1]))
        row, total = row + used, total + cost
    return total


def cheapest_edits(turns: str) -> tuple[int, str, str]:
    """Cost, edits and resulting roles for a conversation given as one letter for each turn.

    Edits are K, R, D and I. Of equally cheap repairs the one whose edits come
    first in ASCII order wins: the search tries edits in that order, so what it
    finds first stays. Roles have a letter for each edit, ``-`` for a deleted turn.
    """
    bounds = _suffix_bounds(turns)
    best, found = _first_cost(turns, bounds), None
    cheapest: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, "", 0, EMPTY, 0)]
    while stack:
        depth, step, row, state, cost = stack.pop()
        least = cost + bounds[row][state]
        if least > best or (found is not None and least == best) or cheapest.get((row, state), cost + 1) <= cost:
            continue
        cheapest[row, state] = cost
        path[depth:] = [step]
        if row == len(turns) and state in (EMPTY, AFTER_ASSISTANT):
            best, found = cost, path[1:]
            continue
        moves = _MOVES[turns[row] if row < len(turns) else ""][state]
        stack.extend((depth + 1, step, row + used, then, cost + price) for step, used, then, price in reversed(moves))
    return best, "".join(s[0] for s in found), "".join(s[1] for s in found)


def _turn_key() -> Column:
    """Equal for equal rows only; never null."""
    return F.md5(F.to_json(F.struct("conv_id", "turn", "role", "text")))


def turn_faults(turns: DataFrame) -> DataFrame:
    """Each row of ``turns(conv_id, turn, role, text)`` with its place in the order of conversations and its first fault.

    A turn is ``blank`` without visible characters, ``duplicate`` if its role and
    text came earlier in the conversation, and ``truncated`` if it does not end in
    ``.``, ``!`` or ``?``. Turns of one number, nulls first, are ordered by role,
    then by a digest of the text. A null text is blank. Returns key, conv_id,
    turn, role, place and fault, without texts.
    """
    text = F.coalesce("text", F.lit(""))
    facts = turns.select(
        _turn_key().alias("key"), "conv_id", "turn", "role", F.md5(text).alias("said"),
        F.when(~text.rlike(_NOT_SPACE), "blank").when(~text.rlike(_ENDS_WELL), "truncated").alias("fault"),
        # Tells equal rows apart, so that many of them still spread over partitions.
        F.monotonically_increasing_id().alias("row"))
    placed = materialize(with_position(facts, [F.col(c) for c in ("conv_id", "turn", "role", "said", "row")], "place"))
    firsts = placed.groupBy("conv_id", "role", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    repeated = F.col("new").isNull() & ~F.col("fault").eqNullSafe("blank")
    return (placed.join(firsts, "place", "left")
            .select("key", "conv_id", "turn", "role", "place", F.when(repeated, "duplicate").otherwise(F.col("fault")).alias("fault")))


def _as_letter() -> Column:
    role = F.coalesce(F.nullif(F.instr(F.lit(_SOUND[:3]), F.left("role", F.lit(1))), F.lit(0)), F.lit(4))
    role = F.when(F.length("role") > 0, role).otherwise(4)
    group = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 4).otherwise(8)
    return F.substr(F.lit(_SOUND + _UNFINISHED + _MUST_GO), role + group, F.lit(1))


def _joined(order: str, value: str) -> Column:
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda x: x[value]), "")


def repair_plans(faults: DataFrame) -> DataFrame:
    """One row for each conversation: what is wrong with it, and its cheapest repair.

    Returns conv_id, first (the place of its first turn), gaps (turn numbers left
    out), blank, duplicate, truncated, illegal (neighbours whose roles can't
    follow each other), cost, audit (the edits' initials) and roles. ``faults``
    comes from ``turn_faults``.
    """
    @F.pandas_udf("cost long, audit string, roles string, illegal long")
    def search(turns: pd.Series) -> pd.DataFrame:
        rows = []
        for letters in turns:
            initials = letters.translate(_INITIALS)
            illegal = sum(pair not in _FOLLOWS for pair in zip(initials, initials[1:]))
            rows.append((*cheapest_edits(letters), illegal))
        return pd.DataFrame(rows, columns=["cost", "audit", "roles", "illegal"])

    def number(fault: str) -> Column:
        return F.count_if(F.col("fault") == fault).alias(fault)

    kinds = ("blank", "duplicate", "truncated")
    # Letters are joined a thousand turns at a time, so even a very long conversation is a short list of strings.
    chunks = (faults.withColumn("letter", F.coalesce(_as_letter(), F.lit("o")))
              .groupBy("conv_id", F.expr(f"place div {_CHUNK}").alias("chunk"))
              .agg(_joined("place", "letter").alias("letters"), F.min("place").alias("first"), *map(number, kinds)))
    conversations = chunks.groupBy(F.struct("conv_id").alias("id")).agg(
        _joined("chunk", "letters").alias("letters"), F.min("first").alias("first"), *[F.sum(k).alias(k) for k in kinds])
    gaps = faults.groupBy(F.struct("conv_id").alias("id")).agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return (conversations.join(gaps, "id").withColumn("found", search("letters"))
            .select("id.conv_id", "first", "gaps", *kinds, "found.*"))


def _kept_turns(plans: DataFrame) -> DataFrame:
    """conv_id, position, place and new_role of each turn in the repaired conversations; inserted turns have no place."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            edits = np.frombuffer("".join(batch["audit"]).encode(), "S1")
            roles = np.frombuffer("".join(batch["roles"]).encode(), "S1")
            sizes = batch["audit"].str.len().to_numpy()
            ends = np.cumsum(sizes)
            has_turn = edits != b"I"
            turns = np.cumsum(has_turn)
            before = np.r_[0, turns][ends - sizes]
            place = pd.Series(np.repeat(batch["first"].to_numpy() - before, sizes) + turns - 1, dtype="Int64")
            changed = np.isin(edits, [b"R", b"I"])
            yield pd.DataFrame({
                "conv_id": batch["conv_id"].astype("Int64").repeat(sizes).to_numpy(),
                "position": np.arange(len(edits)) - np.repeat(ends - sizes, sizes),
                "place": place.where(has_turn), "new_role": np.where(changed, pd.Series(roles).map(_ROLES), None),
            })[edits != b"D"]

    return (plans.where("audit <> ''").select(F.col("conv_id").cast("long"), "first", "audit", "roles")
            .mapInPandas(listed, "conv_id long, position long, place long, new_role string"))


def repaired_turns(turns: DataFrame, faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (ascending, with gaps), role and text."""
    texts = turns.select(_turn_key().alias("key"), F.col("role"), F.col("text")).dropDuplicates(["key"])
    kept = _kept_turns(plans).join(faults.select("place", "key"), "place", "left")
    return (kept.join(texts, "key", "left")
            .select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and SHA-256 of each conversation written as ``role:text`` lines.

    Turns stream through in order, so memory stays bounded however long a conversation is.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].astype("Int64"), batch["line"]):
                conv_id = None if pd.isna(conv_id) else conv_id
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["conv_id", "sha256"]).astype({"conv_id": "Int64"})

    lines = repaired.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
            .mapInPandas(digest, "conv_id long, sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of each conversation in ``turns(conv_id, turn, role, text)``.

    Returns conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit and
    repaired_sha256. ``conversations(conv_id)`` may name more conversations than
    have turns; those get zeros, no edits and the digest of nothing. Turns of a
    null conv_id form a conversation of their own. Turns whose role starts with
    none of s, u and a never stay as they are.
    """
    faults = materialize(turn_faults(turns))
    plans = materialize(repair_plans(faults))
    digests = conversation_digests(repaired_turns(turns, faults, plans))
    by_id = F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("id")
    named = (turns if conversations is None else conversations).select(by_id).distinct()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (named.join(plans.select(by_id, *counts, "audit"), "id", "left").join(digests.select(by_id, "sha256"), "id", "left")
            .select("id.conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
