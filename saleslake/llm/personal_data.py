"""Find personal data in texts with DataFrame expressions.

Four kinds have fixed patterns: e-mail and IP addresses, card and phone
numbers. Credentials, people's names, postal addresses, local phone numbers
and id numbers have none, so labelers vote on every candidate: its shape,
word lists, and what stands around it. For each kind, expectation-
maximisation estimates from the votes alone how reliable each labeler is;
its soft labels then train a naive Bayes classifier over votes and surface
features, which decides. Both work on counts of the few possible feature
patterns, whatever the number of texts.

A name is a candidate after a title or a label such as "Name:", or if it
begins with a common given name.

Positions are code points, ends exclusive. NULL and empty texts have no
spans; every row is judged by its own text.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log, prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.session import ensure_checkpoint_dir

# A match begins where the previous one ended or where a run of its characters
# begins; possessive repeats keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OPAQUE = r"(?:\G|(?<![A-Za-z0-9_-]))(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Words that stand before credentials.
CREDENTIAL_WORDS = ["token", "key", "secret", "password", "passwd", "pwd", "auth", "bearer", "credential", "apikey"]

#: Common given names.
GIVEN_NAMES = """
Aaron Adam Ahmed Alan Alice Amanda Amy Ana Andrea Andrew Angela Anna Anne Anthony Antonio Barbara Ben Benjamin Brian Carlos Carol
Caroline Catherine Charles Charlotte Chris Christina Christopher Claire Daniel David Deborah Diana Donald Donna Edward Elena Elizabeth
Emily Emma Eric Eva Fatima Francisco Frank George Grace Hannah Hans Helen Henry Ivan Jack James Jane Jason Jean Jennifer Jessica Joan
John Jonathan Jose Joseph Joshua Juan Julia Karen Kate Kevin Laura Lisa Louis Lucas Luis Margaret Maria Mark Martin Mary Matthew
Michael Michelle Mohammed Nancy Nicholas Nicole Olga Oliver Olivia Patricia Patrick Paul Peter Priya Rachel Rebecca Richard Robert
Ruth Ryan Samuel Sandra Sara Sarah Simon Sophie Stephen Steven Susan Thomas Timothy Victoria William
""".split()
#: What English addresses end in.
STREETS = "Street St Avenue Ave Road Rd Lane Ln Drive Dr Boulevard Blvd Court Ct Square Terrace Place Way Close Crescent".split()
_CAPITALISED = r"(?:\p{Lu}')?+\p{Lu}\p{L}++(?:[-']\p{Lu}\p{L}++)?+"
NAME = (
    rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?<=\b(?:Mr|Mrs|Ms|Dr|Prof)\.? ){_CAPITALISED}(?: {_CAPITALISED}){{0,2}}+"
    rf"|(?:(?<=\b(?:[Nn]ame|[Cc]ontact|[Pp]atient|[Cc]ustomer|[Ee]mployee): )|(?=(?:{'|'.join(GIVEN_NAMES)}) ))"
    rf"{_CAPITALISED}(?: \p{{Lu}}\.)?+(?: {_CAPITALISED}){{1,2}}+)"
)
ADDRESS = r"(?<![\p{L}\p{N}.,:/-])(?:[0-9]{1,5}+[A-Za-z]?+(?: \p{Lu}\p{L}++){1,4}+|\p{Lu}\p{L}*(?:stra\u00DFe|strasse|weg|platz|gasse) [0-9]{1,4}+[a-z]?+)(?![\p{L}\p{N}])"
LOCAL_PHONE = r"(?<![0-9A-Za-z+.(-])(?<![0-9)][ .-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])"
ID_NUMBER = r"(?<![0-9A-Za-z-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}[A-Z]?)(?![0-9A-Za-z-])"

_SPANS = "array<struct<start:int,end:int,match:string,before:string,after:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places and surroundings."""

    def place(parts: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            piece, match = F.get(parts["pieces"], i), F.get(parts["matches"], i)
            start = done["at"] + F.length(piece)
            span = F.struct(
                start.alias("start"), (start + F.length(match)).alias("end"), match.alias("match"),
                F.lower(F.right(piece, F.lit(24))).alias("before"), F.left(F.get(parts["pieces"], i + 1), F.lit(24)).alias("after"),
            )
            return F.struct((start + F.length(match)).alias("at"), F.concat(done["spans"], F.array(span)).cast(_SPANS).alias("spans"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(parts["matches"]) - 1), none, add, lambda done: done["spans"])

    parts = F.struct(F.split(text, pattern, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"))
    return F.when(text.rlike(pattern), _with(parts, place)).otherwise(F.array().cast(_SPANS))


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["match"], "[^0-9]", "")


def _valid_card(span: Column) -> Column:
    return F.length(_digits(span)).between(13, 19) & F.call_function("luhn_check", _digits(span))


KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (EMAIL, "@", lambda s: F.lit(True)),
    "ip": (IP, ".", lambda s: s["match"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    "card": (CARD, "", _valid_card),
    "phone": (PHONE, "+", lambda s: F.length(_digits(s)).between(9, 15)),
}


def _before(span: Column, words: str) -> Column:
    """Whether the lower-cased text before a candidate ends in ``words``."""
    return F.rlike(span["before"], F.lit(f"(?:{words})$"))


def _secret(span: Column) -> tuple[list[Column], list[Column]]:
    word, digits = span["match"], F.length(_digits(span))
    votes = [
        word.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$") | (word.rlike("[a-z]") & word.rlike("[A-Z]") & word.rlike("[0-9]")),
        _before(span, "(?:" + "|".join(CREDENTIAL_WORDS) + ")[^a-z0-9]{0,6}"),
        _before(span, "[=:]\\s*[\"']?"),
        (5 * digits > F.length(word)) & (10 * digits < 9 * F.length(word)),
    ]
    return votes, [F.length(word) >= 24, _before(span, "[\"']") & F.left(span["after"], F.lit(1)).isin('"', "'")]


def _name(span: Column) -> tuple[list[Column], list[Column]]:
    votes = [
        _before(span, r"\b(?:mr|mrs|ms|dr|prof)\.? "),
        F.regexp_extract(span["match"], r"^\p{L}+", 0).isin(GIVEN_NAMES),
        _before(span, r"\b(?:name|contact|patient|customer|employee|dear|regards|sincerely|signed|resident|tenant|born|mr|mrs|ms|dr|prof)\b[^a-z0-9]{0,3}(?:is )?"),
    ]
    return votes, [F.contains(span["match"], F.lit(" ")), span["after"].rlike(r"^[,;]? ?(?:[(<]|born|aged|lives|[0-9+]|[^ ]+@)")]


def _address(span: Column) -> tuple[list[Column], list[Column]]:
    votes = [
        span["match"].rlike(rf"(?: (?:{'|'.join(STREETS)})\b|(?:stra\u00DFe|strasse|weg|platz|gasse) )"),
        _before(span, r"\b(?:address|addresses|lives? at|living at|resid(?:es|ing) at|home|ship to|deliver to|mail to|send to|moved to|wohnt in der|anschrift)\b[^a-z0-9]{0,3}"),
        span["after"].rlike(r"^\.?,? (?:(?:Apt|Suite|Unit|Flat)\b|[0-9]{4,6}\b|\p{Lu}\p{L}+,? (?:\p{Lu}{2} )?[0-9]{4,6}\b)"),
    ]
    return votes, [span["match"].rlike("^[0-9]+[A-Za-z]? [^ ]+ [^ ]+")]


def _local_phone(span: Column) -> tuple[list[Column], list[Column]]:
    votes = [
        span["match"].rlike(r"^(?:\(?[2-9][0-9]{2}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}|\(?0[0-9 /()-]{7,})$"),
        _before(span, r"\b(?:phone|telephone|tel|call|mobile|cell|fax|text|ring|whatsapp|telefon|handy)\b[^0-9]{0,12}"),
        _before(span, r"(?:[:=]|\bat|\bon|\bis|\bme|\bnumber|\btel\.?) *"),
    ]
    return votes, [F.startswith(span["match"], F.lit("("))]


def _id_number(span: Column) -> tuple[list[Column], list[Column]]:
    votes = [
        span["match"].rlike(r"^(?:(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}|[A-Z]{1,2}[0-9]{7,8}[A-Z]?)$"),
        _before(span, r"\b(?:ssn|social security|passport|national id|identity card|tax id|licen[cs]e|insurance)\b[^0-9]{0,12}"),
        _before(span, r"(?:[:=#]|\bno\.?|\bnr\.?|\bnumber|\bis|\bssn) *"),
    ]
    return votes, [span["match"].rlike("^[0-9]")]


#: Kinds that are voted on: candidates, then the labelers' votes and further surface features of one.
VOTED: dict[str, tuple[str, Callable[[Column], tuple[list[Column], list[Column]]]]] = {
    "secret": (OPAQUE, _secret),
    "name": (NAME, _name),
    "address": (ADDRESS, _address),
    "local_phone": (LOCAL_PHONE, _local_phone),
    "id_number": (ID_NUMBER, _id_number),
}
VOTES, FEATURES = 4, 6
#: How often labelers are believed to vote on other text and on personal data. This counts for half as much as
#: the candidates where all of those have some cue, so that there may be no other text to learn from.
BELIEF = 0.1, 0.7


def _pattern(bits: list[Column]) -> Column:
    """Votes and features of a candidate as the bits of one number."""
    return sum((F.when(b, F.lit(1 << i)).otherwise(F.lit(0)) for i, b in enumerate(bits)), F.lit(0))


def _bit(pattern: int, i: int) -> int:
    return pattern >> i & 1


def estimate_reliability(counts: dict[int, int], n_votes: int = VOTES, belief: float = 0, rounds: int = 50) -> dict[int, float]:
    """Chance that a vote pattern marks personal data, by expectation-maximisation from the majority vote."""
    chance = {p: 0.9 if sum(_bit(p, i) for i in range(n_votes)) * 2 > n_votes else 0.1 for p in counts}
    total = sum(counts.values())
    weight = belief * total
    for _ in range(rounds):
        mass = [sum(n * (1 - chance[p]) for p, n in counts.items()), sum(n * chance[p] for p, n in counts.items())]
        votes = [[(1 + weight * BELIEF[c] + sum(n * (chance[p] if c else 1 - chance[p]) * _bit(p, i) for p, n in counts.items())) / (2 + weight + mass[c]) for i in range(n_votes)] for c in (0, 1)]
        for p in counts:
            like = [(1 + mass[c]) / (2 + total) * prod(v if _bit(p, i) else 1 - v for i, v in enumerate(votes[c])) for c in (0, 1)]
            chance[p] = like[1] / (like[0] + like[1])
    return chance


def accepted_patterns(counts: dict[int, int], n_votes: int = VOTES, n_features: int = FEATURES, belief: float = 0) -> list[int]:
    """Feature patterns that the classifier trained on the soft labels takes for personal data."""
    chance = estimate_reliability(counts, n_votes, belief)
    mass = [1 + sum(n * (1 - chance[p]) for p, n in counts.items()), 1 + sum(n * chance[p] for p, n in counts.items())]
    share = [[(1 + sum(n * (chance[p] if c else 1 - chance[p]) * _bit(p, i) for p, n in counts.items())) / (1 + mass[c]) for i in range(n_features)] for c in (0, 1)]

    def score(p: int) -> float:
        odds = [log((share[1][i] if _bit(p, i) else 1 - share[1][i]) / (share[0][i] if _bit(p, i) else 1 - share[0][i])) for i in range(n_features)]
        return log(mass[1] / mass[0]) + sum(odds)

    return [p for p in counts if score(p) > 0]


def personal_data(documents: DataFrame) -> DataFrame:
    """Counts and places of personal data in every row of ``doc_id, text``."""
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = {kind: F.when(F.contains(text, F.lit(sign)), F.filter(spans(text, pattern), valid)).otherwise(F.array().cast(_SPANS)) for kind, (pattern, sign, valid) in KINDS.items()}
    places = [F.transform(s, lambda x: F.struct(x["start"], x["end"])).alias(kind) for kind, s in found.items()]
    sizes: dict[str, tuple[int, int]] = {}

    def candidates(kind: str) -> Column:
        pattern, labelers = VOTED[kind]

        def judged(span: Column) -> Column:
            votes, surface = labelers(span)
            sizes[kind] = len(votes), len(votes) + len(surface)
            return F.struct(span["start"], span["end"], _pattern([*votes, *surface]).alias("pattern"))

        return F.transform(spans(text, pattern), judged).alias(kind)

    def patterns(kind: str) -> Column:
        return F.transform(f"{kind}.pattern", lambda p: F.struct(F.lit(kind).alias("kind"), p.alias("pattern")))

    all_spans = documents.select(F.col("doc_id").cast("long"), *places, *map(candidates, VOTED)).checkpoint()
    counts: dict[str, dict[int, int]] = {kind: {} for kind in VOTED}
    for r in all_spans.select(F.inline(F.concat(*map(patterns, VOTED)))).groupBy("kind", "pattern").count().collect():
        counts[r["kind"]][r["pattern"]] = r["count"]

    def accepted(kind: str) -> Column:
        taken = F.array(*map(F.lit, accepted_patterns(counts[kind], *sizes[kind], belief=0 if kind == "secret" else 0.5))).cast("array<int>")
        return F.filter(kind, lambda s: F.array_contains(taken, s["pattern"]))

    def named(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    base = F.concat(*[named(kind, F.col(kind)) for kind in KINDS])
    return all_spans.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
        F.concat_ws(",", base, *[named(kind, accepted(kind)) for kind in VOTED]).alias("spans"),
    )


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
