"""Reviewer answers: the card-callback log, chat commands and request resolution.

Card callbacks are appended to JSON-lines logs; each line is parsed once into
a `VARIANT` (`try_parse_json`) and typed fields are read from it, so a log of
any size is parsed in the JVM.  Chat messages are classified with the column
expressions of `demandscope.functions.commands`.

A review request waits for the first eligible answer after it was sent:

* card callbacks of the same trial (or with no trial) received at most one
  second before the request, no sender check;
* text messages of the request's chat, strictly after the request in
  milliseconds, from a sender on the allow-list;
* at or before the deadline `requested_at + timeout_s` (none when
  `timeout_s <= 0`).

The earliest such event wins, a card winning ties.  Lookups use
`demandscope.operators.asof.next_event`, so no request is paired with all
later events of its chat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscope.functions.commands import with_command
from demandscope.functions.nested import nested_object
from demandscope.functions.parsing import DECIMAL_RE, strip_ws, with_fenced_columns
from demandscope.operators.asof import next_event

# Actions a card may log that the loop understands; anything else is free text.
CARD_ACTIONS = ["keep", "rollback", "reverse", "revise", "branch", "stop", "status", "supplement"]
# Keys of a supplement object that may carry the reviewer's text, in priority order.
SUPPLEMENT_KEYS = ["supplement", "text", "message", "raw"]
# The automatic decision used when a reviewer only adds text or asks for status.
AUTO_SUGGESTION = "keep"
RECOVERY_ACTIONS = ["resume", "retry-stage", "skip-stage"]

# Lookup kinds of the answer search.
_SAME_TRIAL, _ANY_TRIAL, CHAT = "card_trial", "card_any", "chat"

_NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

ACTION_COLUMNS = [
    "log_file",
    "line_no",
    "received_at",
    "trial_id",
    "action",
    "supplement",
    "phase",
    "reviewer",
    "raw",
]


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field_text(v: Column, path: str) -> Column:
    """A JSON field as text: strings as they are, other values as compact JSON, NULL when absent or null."""
    x = F.try_variant_get(v, path, "variant")
    t = _vtype(x)
    return F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("string")).when(
        t == "STRING", F.try_variant_get(x, "$", "string")
    ).otherwise(F.to_json(x))


def parse_action_lines(lines: DataFrame) -> DataFrame:
    """Typed card-callback records, with `_status` = ok / rejected (blank and broken lines removed).

    A line is kept when it is a JSON object (surrounding white space allowed,
    nothing after the closing brace).  `received_at` must be a JSON number or
    numeric text; an absent value counts 0; anything else rejects the line.
    """
    lines = with_fenced_columns(lines, {"_v": F.try_parse_json(F.col("line"))})
    text = strip_ws(F.col("line"))
    v = F.col("_v")
    is_object = text.rlike(r"(?s)^\{.*\}$") & F.startswith(_vtype(v), F.lit("OBJECT"))
    ra = F.try_variant_get(v, "$.received_at", "variant")
    ra_type = _vtype(ra)
    ra_text = strip_ws(F.try_variant_get(ra, "$", "string"))
    received_at = (
        F.when(ra.isNull(), F.lit(0.0))
        .when(F.is_variant_null(ra), F.lit(None).cast("double"))
        .when(ra_type.rlike(_NUMERIC_TYPES), F.try_variant_get(ra, "$", "double"))
        .when((ra_type == "STRING") & ra_text.rlike(DECIMAL_RE), ra_text.try_cast("double"))
    )
    objects = with_fenced_columns(lines.where(is_object), {
        "_received_at": received_at,
        **{f"_{k}": _field_text(v, f"$.{k}") for k in ("trial_id", "action", "supplement", "phase", "reviewer", "raw")},
        "_supplement_v": F.try_variant_get(v, "$.supplement", "variant"),
        "_raw_is_text": F.coalesce(_vtype(F.try_variant_get(v, "$.raw", "variant")) == "STRING", F.lit(False)),
    })
    parsed = objects.select(
        "log_file",
        F.col("line_no").cast("long").alias("line_no"),
        F.col("_received_at").alias("received_at"),
        *[F.col(f"_{k}").alias(k) for k in ("trial_id", "action", "supplement", "phase", "reviewer", "raw")],
        "_supplement_v",
        "_raw_is_text",
        "line",
    )
    return parsed.withColumn("_status", F.when(F.col("received_at").isNull(), "rejected").otherwise("ok"))


def action_records(lines: DataFrame) -> DataFrame:
    """Accepted card-callback records (rejected and broken lines left out)."""
    return parse_action_lines(lines).where(F.col("_status") == "ok").select(*ACTION_COLUMNS, "_supplement_v", "_raw_is_text")


def rejected_action_lines(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects but whose `received_at` is not a number."""
    return (
        parse_action_lines(lines)
        .where(F.col("_status") == "rejected")
        .select("log_file", "line_no", "line", F.lit("received_at is not a number").alias("reason"))
    )


def clean_supplement(v: Column) -> Column:
    """One trimmed string or NULL from a supplement value of any JSON type."""
    t = _vtype(v)
    as_text = strip_ws(F.try_variant_get(v, "$", "string"))
    nested = [
        F.when(
            _vtype(F.try_variant_get(v, f"$.{k}", "variant")) == "STRING",
            F.nullif(strip_ws(F.try_variant_get(v, f"$.{k}", "string")), F.lit("")),
        )
        for k in SUPPLEMENT_KEYS
    ]
    other = strip_ws(F.to_json(v))
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(t == "STRING", F.nullif(as_text, F.lit("")))
        .when(F.startswith(t, F.lit("OBJECT")), F.coalesce(*nested))
        .when(other.isin("", "{}", "[]"), F.lit(None).cast("string"))
        .otherwise(other)
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Messages polled twice once (rows equal on message_id are copies)."""
    return messages.dropDuplicates(["message_id"])


def message_commands(messages: DataFrame) -> DataFrame:
    return with_command(messages.select("message_id", "chat_id", "text"), "text")


def create_ms(c: str | Column = "create_time") -> Column:
    """create_time text as whole milliseconds, NULL when not a whole number."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def card_commands(records: DataFrame) -> DataFrame:
    """Classify each card's reviewer text (`raw` when it is a non-empty string, else the logged action)."""
    raw = strip_ws(F.col("raw"))
    raw_ok = raw.isNotNull() & (raw != "")
    if "_raw_is_text" in records.columns:
        raw_ok = raw_ok & F.col("_raw_is_text")
    text = F.when(raw_ok, F.col("raw")).otherwise(F.col("action"))
    c = with_command(records, text, prefix="_c_")
    return c.select(
        "log_file",
        "line_no",
        "trial_id",
        "received_at",
        F.col("_c_action").alias("action"),
        F.coalesce(F.col("_c_phase"), F.col("phase")).alias("phase"),
        F.col("_c_supplement").alias("supplement"),
        F.col("action").alias("logged_action"),
    )


def _card_payload(extra: dict[str, Column]) -> Column:
    fields = [
        F.col("received_at").cast("double").alias("t"),
        F.lit(0).alias("src"),
        F.col("log_file").alias("log_file"),
        F.col("line_no").cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("message_id"),
        F.lit(None).cast("long").alias("ms"),
    ]
    return F.struct(*fields, *[c.alias(n) for n, c in extra.items()])


def _message_payload(extra: dict[str, Column]) -> Column:
    fields = [
        (F.col("_ms") / 1000.0).alias("t"),
        F.lit(1).alias("src"),
        F.lit(None).cast("string").alias("log_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("message_id").alias("message_id"),
        F.col("_ms").alias("ms"),
    ]
    return F.struct(*fields, *[c.alias(n) for n, c in extra.items()])


def answer_parts(
    requests: DataFrame,
    cards: DataFrame,
    messages: DataFrame,
    reviewers: DataFrame,
    *,
    card_extra: dict[str, Column],
    message_extra: dict[str, Column],
    card_filter: Column | None = None,
    message_filter: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """What requests look for and what may answer them, to be matched on `_dom` and `_key`.

    The first table has one row per request and kind of answer: `qid`, `trial_id`, `deadline` and the time `_qt` from which an
    answer counts.  The second has one row per event: its time `_et` in the same unit, and its payload `_p`.  `cards` are
    accepted action records; `messages` are de-duplicated chat messages.  `*_extra` add fields to the
    payload (e.g. the decision); `*_filter` narrow which events count at all.
    """
    req = requests.select(
        F.col("request_id").alias("qid"),
        "trial_id",
        "chat_id",
        F.col("requested_at").cast("double").alias("T"),
        F.when(F.col("timeout_s") > 0, F.col("requested_at") + F.col("timeout_s")).alias("deadline"),
    ).withColumns({"_card_from": F.col("T") - 1.0, "_msg_from": F.floor(F.col("T") * 1000).cast("double")})

    c = cards if card_filter is None else cards.where(card_filter)
    c = c.withColumn("_p", _card_payload(card_extra))
    trial = F.coalesce(F.col("trial_id"), F.lit(""))
    cards_ev = c.select(
        F.when(trial == "", F.lit(_ANY_TRIAL)).otherwise(F.lit(_SAME_TRIAL)).alias("_dom"),
        trial.alias("_key"),
        F.col("received_at").cast("double").alias("_et"),
        "_p",
    )

    allowed = reviewers.where(F.col("allowed")).select(F.col("reviewer_id").alias("sender_id")).distinct()
    m = messages.where(F.col("msg_type") == "text").withColumn("_ms", create_ms("create_time"))
    m = m.where(F.col("_ms").isNotNull()).join(allowed, "sender_id", "left_semi")
    if message_filter is not None:
        m = m.where(message_filter)
    m = m.withColumn("_p", _message_payload(message_extra))
    msg_ev = m.select(F.lit(CHAT).alias("_dom"), F.col("chat_id").alias("_key"), F.col("_ms").cast("double").alias("_et"), "_p")

    # One lookup pass for three kinds of answers: cards of the same trial and
    # trial-less cards (seconds, at most one second early), and chat messages
    # (milliseconds, strictly after the request).
    lookups = req.select(
        "qid",
        "trial_id",
        "deadline",
        F.explode(
            F.array(
                F.struct(F.lit(_SAME_TRIAL).alias("_dom"), F.col("trial_id").alias("_key"), F.col("_card_from").alias("_qt")),
                F.struct(F.lit(_ANY_TRIAL).alias("_dom"), F.lit("").alias("_key"), F.col("_card_from").alias("_qt")),
                F.struct(F.lit(CHAT).alias("_dom"), F.col("chat_id").alias("_key"), F.col("_msg_from").alias("_qt")),
            )
        ).alias("_l"),
    ).select("qid", "trial_id", "deadline", "_l._dom", "_l._key", "_l._qt").where(F.col("_key").isNotNull())
    return lookups, cards_ev.unionByName(msg_ev)


def event_answer(payload: Column, dom: Column) -> Column:
    """The answer that an event of `answer_parts` gives, with the fields of `first_answers`."""
    return _least_struct(F.when(dom != CHAT, payload), F.when(dom == CHAT, payload))


def first_answers(requests: DataFrame, *events: DataFrame, bucket_seconds: float = 3600.0, **options) -> DataFrame:
    """Per request: `request_id`, `trial_id`, `deadline` and the first eligible answer as a struct `answer` (NULL when none).

    Takes what `answer_parts` takes.
    """
    lookups, found = answer_parts(requests, *events, **options)
    is_chat = F.col("_dom") == CHAT
    hits = next_event(
        lookups,
        found,
        key=["_dom", "_key"],
        query_time="_qt",
        event_time="_et",
        payload=F.col("_p"),
        strict=is_chat,
        bucket_width=F.when(is_chat, F.lit(bucket_seconds * 1000.0)).otherwise(F.lit(bucket_seconds)),
        out="_hit",
    )
    per_request = hits.groupBy("qid").agg(
        F.min(F.when(F.col("_dom") != CHAT, F.col("_hit"))).alias("_card"),
        F.min(F.when(F.col("_dom") == CHAT, F.col("_hit"))).alias("a3"),
    )
    deadline = F.when(F.col("timeout_s") > 0, F.col("requested_at") + F.col("timeout_s"))
    out = requests.select(F.col("request_id").alias("qid"), "trial_id", deadline.alias("deadline")).join(per_request, "qid", "left")
    card = F.col("_card")
    card = F.when(F.col("deadline").isNull() | (card["t"] <= F.col("deadline")), card)
    message = F.when(
        F.col("deadline").isNull() | (F.col("a3")["ms"] <= F.col("deadline") * 1000.0), F.col("a3")
    )
    return out.select(F.col("qid").alias("request_id"), "trial_id", "deadline", _least_struct(card, message).alias("answer"))


def _least_struct(a: Column, b: Column) -> Column:
    """The smaller of two structs of different field sets, compared on (t, src, log_file, line_no, message_id)."""
    key_a = F.struct(a["t"], a["src"], a["log_file"], a["line_no"], a["message_id"])
    key_b = F.struct(b["t"], b["src"], b["log_file"], b["line_no"], b["message_id"])
    pick_a = b.isNull() | (a.isNotNull() & (key_a <= key_b))
    return F.when(
        a.isNotNull() | b.isNotNull(),
        F.struct(
            F.when(pick_a, a["t"]).otherwise(b["t"]).alias("t"),
            F.when(pick_a, F.lit("card")).otherwise(F.lit("message")).alias("source"),
            F.when(pick_a, F.concat_ws(":", a["log_file"], a["line_no"].cast("string"))).otherwise(b["message_id"]).alias(
                "event_id"
            ),
            F.when(pick_a, a["decision"]).otherwise(b["decision"]).alias("decision"),
            F.when(pick_a, a["supplement"]).otherwise(b["supplement"]).alias("supplement"),
            F.when(pick_a, a["phase"]).otherwise(b["phase"]).alias("phase"),
        )
    )


# Names under which card clients send the fields that a reviewer filled in.
FORM_NAMES = ("form_value", "formValue", "input_values", "inputValues")


def card_payload_commands(payloads: DataFrame, payload_col: str = "payload", value_path: str = "$.action.value", no_trial: str | None = "") -> DataFrame:
    """Commands from raw card-callback payloads (JSON text).

    The button's command is `command` at `value_path`, followed by the trimmed `suggestion` of the form when there is one.  The form is
    the first object under one of `FORM_NAMES`, at any depth.  The text is classified with the review-command rules.
    `trial_id` comes from the button (`no_trial` when absent), whose `phase` replaces the classified one unless it is empty.
    """
    x = with_fenced_columns(payloads, {"_pv": F.try_parse_json(F.col(payload_col)), "_form": F.try_parse_json(nested_object(F.col(payload_col), FORM_NAMES))})

    def get(name: str) -> Column:
        return F.try_variant_get(F.col("_pv"), f"{value_path}.{name}", "string")

    command = F.coalesce(get("command"), F.lit(""))
    suggestion = strip_ws(F.coalesce(F.try_variant_get(F.col("_form"), "$.suggestion", "string"), F.lit("")))
    text = F.when(suggestion != "", strip_ws(F.concat_ws(" ", command, suggestion))).otherwise(command)
    x = with_command(x.withColumn("_text", text), "_text", prefix="_c_")
    phase = get("phase")
    return x.select(
        "*",
        F.col("_c_action").alias("action"),
        F.when(phase.isNotNull() & (phase != ""), phase).otherwise(F.col("_c_phase")).alias("phase"),
        F.col("_c_supplement").alias("supplement"),
        F.coalesce(get("trial_id"), F.lit(no_trial)).alias("trial_id"),
    ).drop("_pv", "_form", "_text", "_c_action", "_c_phase", "_c_supplement")
