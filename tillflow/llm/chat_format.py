"""Chat transcripts from reply trees.

Messages name the message they answer. Every path from a root to a leaf is
one possible conversation; the best-scored paths of each tree are written
out as training text, with the spans a model should learn from. All of it is
joins, windows and column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import saved

START, MIDDLE, END = "<|start|>", "<|message|>", "<|end|>"

#: Control strings of common chat templates, split where a backslash makes them harmless.
CONTROL = r"(<)(\||/?s>)|(\[)(/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` restores it."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL, r"$1$3\\$2$4")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, up) for every message ``node`` on the way from each
    leaf, a message nobody answers, to its root, ``up`` steps above the leaf.

    Each round joins the paths found so far with links twice as long as the
    round before, so a chain of n replies takes log2(n) rounds. Where replies
    answer each other in a circle, a path from outside ends after one turn of
    it; a circle that nobody else answers to has no leaf and no path.
    """
    links = messages.select("tree", "node", "parent")
    answered = links.filter("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    paths = links.join(answered, ["tree", "node"], "left_anti").select(
        "tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("up")
    )
    jumps, steps = links.filter("parent is not null"), 1
    largest = links.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while steps <= 2 * largest:
        above = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("parent").alias("node"), (F.col("up") + steps).alias("up"))
        above = saved(above, "reply-paths")
        if above.isEmpty():
            return paths
        paths = paths.union(above)
        further = jumps.select("tree", F.col("node").alias("parent"), F.col("parent").alias("next"))
        jumps = saved(jumps.join(further, ["tree", "parent"]).select("tree", "node", F.col("next").alias("parent")), "reply-jumps")
        steps *= 2
    # Only circles lead further up than a tree has messages.
    return paths.groupBy("tree", "leaf", "node").agg(F.min("up").alias("up"))


def format_chats(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """Format the ``branches`` best paths of each reply tree.

    ``messages`` has tree, node, parent (null at a root), role, text and
    score. A path's score is the sum of its messages', a null one counts 0;
    ties go to the smaller leaf. Returns tree, leaf, formatted and loss_spans:
    begin and length, in characters of ``formatted``, of each text by
    ``learn_from``. Null roles and texts are written as empty. A message whose
    parent is missing heads its path. Messages without a tree form one tree.
    """
    # A structure equals another that holds null too, so the joins keep such messages.
    messages = messages.withColumn("tree", F.struct("tree"))
    own = messages.select("tree", "node", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = reply_paths(messages).join(own, ["tree", "node"])
    scored = paths.groupBy("tree", "leaf").agg(F.sum("score").alias("_path_score"))
    best = scored.withColumn("_rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("_path_score"), "leaf")))
    chosen = paths.join(best.filter(F.col("_rank") <= branches).select("tree", "leaf"), ["tree", "leaf"])
    text = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(MIDDLE))
    turns = chosen.select("tree", "leaf", "up", "role", text.alias("text"), head.alias("head"))
    turn = F.concat("head", "text", F.lit(END))
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("up"))
    begin = F.sum(F.length(turn)).over(so_far) - F.length(turn) + F.length("head")
    placed = turns.select("tree", "leaf", "up", turn.alias("turn"), begin.alias("begin"), F.length("text").alias("length"), "role")
    listed = placed.groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn", "begin", "length", "role"))).alias("turns")
    )
    learnt = F.filter("turns", lambda t: t["role"] == learn_from)
    return listed.select(
        F.col("tree.tree").alias("tree"),
        "leaf",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(learnt, lambda t: F.struct(t["begin"].alias("begin"), t["length"].alias("length"))).alias("loss_spans"),
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """The turns (role, text) and the learnt text of each formatted chat,
    read back from its characters and spans alone."""
    pieces = F.slice(F.split("formatted", r"<\|start\|>"), F.lit(2), F.greatest(F.lit(0), F.size(F.split("formatted", r"<\|start\|>")) - 1))

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring_index(piece, END, 1), r"<\|message\|>")
        return F.struct(unescape(F.get(parts, 0)).alias("role"), unescape(F.get(parts, 1)).alias("text"))

    learnt = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", (s["begin"] + 1).cast("int"), s["length"])))
    return formatted.select("tree", "leaf", "formatted", F.transform(pieces, turn).alias("turns"), F.array_join(learnt, "").alias("learnt"))


def as_tree(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees in which each
    row answers the one before it, in order of turn, then role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and sum up what the output says: conv_id,
    n_turns, turns_sha256 (role and text of each turn, a newline after each),
    loss_chars and loss_sha256 (the learnt text), formatted_chars. Turns
    without a conv_id form one conversation."""
    back = read_chats(format_chats(as_tree(conversations)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
