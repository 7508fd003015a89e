"""Chat sessions as streaming state: each conversation's history lives in the
state store, so messages of one conversation are answered in order."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "conv_id long, input_id long, event string, reply string, history_turns long, error string"
STATE_SCHEMA = "history string"


def session_function(make_client: Callable):
    """The per-conversation state function for ``make_client``'s model.

    A message gets a reply and both turns join the history; 'clear' empties
    the history; 'exit' or a blank message ends the session and drops its
    state, so a later message starts afresh. A message that the model fails on is
    reported as failed and leaves the history as it was.
    """
    client: list = []

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if not client:
            client.append(make_client())
        call = client[0]
        history = json.loads(state.get[0]) if state.exists else []
        active = True
        out = []
        rows = pd.concat(list(batches)).sort_values(["sent_at", "input_id"])
        for r in rows.itertuples(index=False):
            text = None if pd.isna(r.text) else str(r.text).strip()
            if not text or text.lower() == "exit":
                history, active = [], False
                out.append((key[0], r.input_id, "ended", None, 0, None))
                continue
            active = True
            if text.lower() == "clear":
                history = []
                out.append((key[0], r.input_id, "cleared", None, 0, None))
                continue
            msgs = [{"role": "assistant" if h["role"] == "model" else h["role"], "content": h["text"]}
                    for h in history] + [{"role": "user", "content": text}]
            try:
                reply = "".join(c for c in call(msgs, {}) if c)
            except Exception as exc:
                out.append((key[0], r.input_id, "failed", None, len(history), f"{type(exc).__name__}: {exc}"))
                continue
            history += [{"role": "user", "text": text}, {"role": "model", "text": reply}]
            out.append((key[0], r.input_id, "reply", reply, len(history), None))
        if active and history:
            state.update((json.dumps(history),))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["conv_id", "input_id", "event", "reply", "history_turns", "error"])
    return step


def chat_sessions(inputs: DataFrame, make_client: Callable) -> DataFrame:
    """Streaming events (reply, failed, cleared, ended) for a stream of chat inputs."""
    rows = inputs.select("conv_id", "input_id", "sent_at", "text")
    return rows.groupBy("conv_id").applyInPandasWithState(
        session_function(make_client), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
