"""Chat formatting with typed content parts and a loss mask.

A turn's content is a list of parts: text, image, audio or document.  They are flattened in order;
every part that is not text becomes a placeholder, and the attachment list records what it stands
for and how many tokens it will expand to.  Control strings inside texts are escaped, so a
formatted conversation can be read back turn by turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<kind:string,text:string,ref:string,amount:double>"
#: Tokens for one unit of ``amount``: a pixel, a millisecond, a page.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 1 / 40, "document": 600.0}


def escape(text: Column) -> Column:
    r"""Break up ``<|``: it gets one backslash more than it has, so that :func:`unescape` is exact."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    role = F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25"))
    return escape(F.replace(role, F.lit("\n"), F.lit("%0A")))


def text_parts(text: Column) -> Column:
    """The content of a turn that has only text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("amount")))


def _flat(part: Column) -> Column:
    shown = escape(F.coalesce(part["text"], F.lit("")))
    for kind in TOKENS_PER_UNIT:
        shown = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
    return shown


def _tokens(part: Column) -> Column:
    rate = F.lit(0.0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        rate = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(rate)
    return F.ceil(F.coalesce(part["amount"], F.lit(0.0)) * rate)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of :data:`PART`); other
    columns are ignored.  Returns ``conv_id``, ``formatted``, ``mask`` and ``attachments``:

    * ``mask`` has an entry for each turn of ``formatted``: its length, and from where to where its
      text is trained on (code points from the turn's start; equal if it is not).
    * ``attachments`` lists ``position`` of the turn, ``kind``, ``ref`` and ``n_tokens`` in order.

    Turns are ordered by number, nulls first; ties, and repeated rows, by role and then by text, and all
    are kept.  A null text or role counts as empty, null ``parts`` as none, and an unknown kind
    as text.  Texts that touch are joined by a line feed.  A null ``conv_id`` is a conversation too.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    body = F.array_join(F.transform(parts, _flat), "\n")
    head = F.concat(F.lit(START), _role(F.col("role")), F.lit("\n"))
    files = F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT))
    rows = turns.select("conv_id", "turn", "role", body.alias("body"), head.alias("head"), F.transform(files, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("n_tokens"))).alias("files"))
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "body", "head", "files"))).alias("rows"))
    trained = lambda r: F.when(r["role"].eqNullSafe(F.lit(trained_role)), F.length(r["body"])).otherwise(0)
    mask = lambda r: F.struct(
        (F.length(r["head"]) + F.length(r["body"]) + len(END) + 1).alias("length"),
        F.length(r["head"]).alias("start"),
        (F.length(r["head"]) + trained(r)).alias("end"),
    )
    listed = lambda r, k: F.transform(r["files"], lambda f: F.struct(k.alias("position"), f["kind"].alias("kind"), f["ref"].alias("ref"), f["n_tokens"].alias("n_tokens")))
    return rows.select(
        "conv_id",
        F.array_join(F.transform("rows", lambda r: F.concat(r["head"], r["body"], F.lit(f"{END}\n"))), "").alias("formatted"),
        F.transform("rows", mask).alias("mask"),
        F.flatten(F.transform("rows", listed)).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: its pieces, each with ``role`` and ``text`` as they were."""
    pieces = F.filter(F.split(formatted, r"(?<=<\|im_end\|>\n)"), lambda p: p != "")

    def parsed(piece: Column) -> Column:
        head = F.instr(piece, "\n")
        role = unescape(piece.substr(F.lit(len(START) + 1), head - len(START) - 1))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        text = unescape(piece.substr(head + 1, F.length(piece) - head - len(END) - 1))
        return F.struct(piece.alias("piece"), role.alias("role"), text.alias("text"))

    return F.transform(pieces, parsed)


def trained_text(turns: Column, mask: Column) -> Column:
    """The text under the mask, unescaped, from :func:`read_turns` and the mask beside it."""
    covered = F.zip_with(turns, mask, lambda t, m: unescape(t["piece"].substr(m["start"] + 1, m["end"] - m["start"])))
    return F.array_join(covered, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format text-only ``conversations`` and sum up what can be read back from the result.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed of every turn),
    ``loss_chars`` and ``loss_sha256`` (the text under the mask) and ``formatted_chars``.
    """
    made = format_conversations(conversations.withColumn("parts", text_parts(F.col("text"))))
    read = made.select("conv_id", "mask", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"))
    loss = trained_text(F.col("turns"), F.col("mask"))
    read = read.select("conv_id", "formatted_chars", F.size("turns").cast("long").alias("n_turns"), F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("all"), loss.alias("loss"))
    return read.select("conv_id", "n_turns", F.sha2("all", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
