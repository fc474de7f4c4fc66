"""Render conversations as losslessly parseable training text, using only SQL functions.

Each turn is rendered, parsed back and compared with its source. A mismatch means its content
conflicts with the template, so stricter escaping is applied until the round trip succeeds. This
leaves ordinary text unchanged and prevents content from injecting a turn or leaking into the loss
mask.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cohortline.functions.expressions import with_exprs
from cohortline.functions.expressions import text as literal
from cohortline.llm.arrays import let, exclusive_prefix_sums
from cohortline.sources.tables import require_columns

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: a turn is ``start``, the role, a newline, the text, ``end`` and a newline.

    Inside a role or text, ``escape`` followed by 0, 1, 2 or 3 encodes ``escape``, ``start``,
    ``end`` or a newline, respectively. Methods take and return SQL expressions, in which a turn is
    a struct of ``role`` and ``text``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or self.escape in f"{self.start}{self.end}\n0123":
            raise ValueError(
                "the escape must be one character with no other use in the grammar"
            )
        if self.start in self.end or self.end in self.start:
            raise ValueError("neither marker may contain the other")

    def render(self, turn: str) -> str:
        """Render a turn between the start and end markers, without escaping it."""
        start = literal(self.start)
        end = literal(self.end)
        return rf"concat({start}, {turn}.role, '\n', {turn}.text, {end}, '\n')"

    def parse(self, formatted: str) -> str:
        """Parse text into an array of unescaped turns, or null if the text is malformed."""
        end = literal(self.end)
        turn = _turn_struct(self.unescape("_fields[0]"), self.unescape("_fields[1]"))
        is_turn = r"size(_closed) = 2 AND _closed[1] = '\n' AND size(_fields) = 2"
        fields = let(
            "_fields", r"split(_closed[0], '\n', 2)", f"if({is_turn}, {turn}, NULL)"
        )
        parsed_turn = let("_closed", f"split(_piece, {_regex_escape(end)})", fields)
        turns = f"transform(slice(_pieces, 2, size(_pieces)), _piece -> {parsed_turn})"
        is_valid = "_pieces[0] = '' AND forall(_turns, _each -> _each IS NOT NULL)"
        validated = let("_turns", turns, f"if({is_valid}, _turns, NULL)")
        return let(
            "_pieces",
            f"split({formatted}, {_regex_escape(literal(self.start))})",
            validated,
        )

    def unescape(self, text: str) -> str:
        """Decode the escape sequences in a role or text."""
        for token, code in reversed(self._codes().items()):
            text = f"replace({text}, {literal(code)}, {literal(token)})"
        return text

    def made_safe(self, turn: str) -> str:
        """Apply the minimum escaping needed for a turn to round-trip.

        Tries no escaping, then escaping the delimiters, then escaping the escape character as well.
        The job fails if none of these round-trips, which can only happen with overlapping markers.
        """
        markers = [self.start, self.end]
        result = "raise_error('a turn does not survive the round trip through the chat template')"
        for text_reserved in ([self.escape, *markers], markers, []):
            role_reserved = [*text_reserved, "\n"] if text_reserved else []
            role = self._escaped("_source.role", role_reserved)
            candidate = _turn_struct(role, self._escaped("_source.text", text_reserved))
            round_trips = f"{self.parse(self.render('_attempt'))} = array(_source)"
            result = let(
                "_attempt", candidate, f"if({round_trips}, _attempt, {result})"
            )
        return let("_source", turn, result)

    def _codes(self) -> dict[str, str]:
        reserved = (self.escape, self.start, self.end, "\n")
        return {token: f"{self.escape}{index}" for index, token in enumerate(reserved)}

    def _escaped(self, text: str, reserved: Sequence[str]) -> str:
        for token in reserved:
            text = f"replace({text}, {literal(token)}, {literal(self._codes()[token])})"
        return text


def _turn_struct(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


def _regex_escape(marker: str) -> str:
    """Escape the regex metacharacters in a SQL string constant so that it matches literally."""
    return rf"regexp_replace({marker}, '\\p{{Punct}}', '\\\\$0')"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Turns are grouped into examples by conversation and ``part`` (``turn DIV turns_per_part``). Most
    conversations fit in one example, flagged ``is_whole``. A very long conversation is split across
    many rows and tasks, and concatenating its parts in order gives the full text.

    ``formatted`` is the rendered text. ``loss_spans`` holds the ``start`` and exclusive ``end``, in
    code points, of the text of each turn whose role is in ``loss_roles``. ``n_escaped`` counts the
    turns that needed escaping.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null
    ``conv_id`` form one conversation. Rows with the same turn number, including duplicates, are all
    kept and ordered by role and text. Text is never truncated, empty input returns no rows, and
    other columns are ignored.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"])
    position = f"coalesce(bigint(turn), {2**63 - 1})"
    source = _turn_struct(
        *(f"coalesce(make_valid_utf8(string({name})), '')" for name in ("role", "text"))
    )
    keyed = turns.selectExpr(
        f"struct(conv_id, {position} DIV {turns_per_part} AS part) AS example",
        f"struct({position} AS place, {source} AS turn) AS entry",
    )
    sorted_turns = expr("sort_array(collect_list(entry)).turn AS source")
    grouped = keyed.groupBy("example").agg(sorted_turns)
    escaped = with_exprs(
        grouped.join(_single_part_conversations(keyed), "example", "left"),
        {"safe": f"transform(source, _given -> {template.made_safe('_given')})"},
    )
    rendered = with_exprs(
        escaped, {"rendered": f"transform(safe, _t -> {template.render('_t')})"}
    )

    start = f"_at + {len(template.start)} + length(_t.role) + 1"
    has_loss = (
        " OR ".join(f"_t.role = {literal(role)}" for role in loss_roles) or "false"
    )
    span = f"if({has_loss}, named_struct('start', {start}, 'end', {start} + length(_t.text)), NULL)"
    offsets = exclusive_prefix_sums("transform(rendered, _one -> length(_one))")
    return rendered.selectExpr(
        "example.*",
        "is_whole IS NOT NULL AS is_whole",
        "array_join(rendered, '') AS formatted",
        f"array_compact(zip_with(safe, {offsets}, (_t, _at) -> {span})) AS loss_spans",
        "size(filter(zip_with(source, safe, (_a, _b) -> _a <> _b), _c -> _c)) AS n_escaped",
    )


def _single_part_conversations(keyed: DataFrame) -> DataFrame:
    part_ranges = keyed.groupBy("example.conv_id").agg(
        F.min("example.part").alias("part"), F.max("example.part").alias("last")
    )
    single_part = part_ranges.filter("part = last")
    return single_part.selectExpr(
        "struct(conv_id, part) AS example", "true AS is_whole"
    )


def audit_chats(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and return one row of digests per conversation.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans. Partial SHA-256
    digests cannot be merged, so the texts of a multi-part conversation are concatenated in one row
    here. Single-part conversations are hashed before the shuffle.
    """
    loss_text = template.unescape(
        "substring(formatted, int(_s.start) + 1, int(_s.end - _s.start))"
    )
    turn_text = r"concat(_t.role, '\n', _t.text, '\n')"
    parsed = examples.selectExpr(
        "*",
        f"{template.parse('formatted')} AS parsed",
        f"array_join(transform(loss_spans, _s -> {loss_text}), '') AS loss",
    ).selectExpr("*", f"array_join(transform(parsed, _t -> {turn_text}), '') AS turns")

    def build_digest_expr(name: str) -> str:
        part_struct = f"struct(part, if(is_whole, sha2({name}, 256), {name}) AS piece)"
        combined = f"array_join(sort_array(collect_list({part_struct})).piece, '')"
        return (
            f"if(every(is_whole), {combined}, sha2({combined}, 256)) AS {name}_sha256"
        )

    return parsed.groupBy("conv_id").agg(
        expr("sum(size(parsed)) AS n_turns"),
        expr(build_digest_expr("turns")),
        expr("sum(length(loss)) AS loss_chars"),
        expr(build_digest_expr("loss")),
        expr("sum(length(formatted)) AS formatted_chars"),
        expr("sum(n_escaped) AS n_escaped"),
    )
