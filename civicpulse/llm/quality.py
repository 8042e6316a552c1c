"""Line-first quality rules, built from DataFrame functions only.

Every line of a text is judged by itself; lines that fail are removed, and a
document that loses too much of its text that way is rejected. Words are runs
of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
SENTENCE_END = r"[.!?…。！？][\"'”’»)\]]*(?:\s|$)"
#: Two separators with a label between them, as in menus, breadcrumbs and tables.
NAVIGATION = r"[|›•·][^|›•·]{0,40}[|›•·]"

#: Phrases of page furniture in English, German, French and Spanish; a short line that holds one is boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "use of cookies",
    "uses cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "click here",
    "read more",
    "sign in",
    "log in",
    "subscribe to our newsletter",
    "share this",
    "back to top",
    "skip to content",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "cookies akzeptieren",
    "verwendet cookies",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "javascript aktivieren",
    "klicken sie hier",
    "hier klicken",
    "weiterlesen",
    "newsletter abonnieren",
    "zurück nach oben",
    "zum inhalt springen",
    "tous droits réservés",
    "accepter les cookies",
    "utilise des cookies",
    "politique de confidentialité",
    "mentions légales",
    "activer javascript",
    "cliquez ici",
    "lire la suite",
    "abonnez-vous à notre newsletter",
    "retour en haut",
    "aller au contenu",
    "todos los derechos reservados",
    "aceptar cookies",
    "utiliza cookies",
    "política de privacidad",
    "condiciones de uso",
    "activar javascript",
    "haga clic aquí",
    "haz clic aquí",
    "leer más",
    "iniciar sesión",
    "volver arriba",
    "ir al contenido",
)
#: The phrases as whole words, so that "blog in" holds no "log in".
BOILERPLATE_PATTERN = rf"(?<!\p{{L}})(?:{'|'.join(BOILERPLATE)})(?!\p{{L}})"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules.

    ``max_mark_share`` is the share of a line's characters that may be symbols
    or sentence marks (``spare_marks`` more are always allowed),
    ``max_boilerplate_chars`` is the longest line that a phrase of page
    furniture condemns, and ``max_lost_share`` is the share of a text's
    characters that may go before the document is rejected.
    """

    max_mark_share: float = 0.08
    spare_marks: int = 3
    max_boilerplate_chars: int = 200
    max_lost_share: float = 0.5


def line_passes(line: Column, rules: LineRules) -> Column:
    """Whether a line is text: punctuated like sentences, and neither navigation nor boilerplate.

    Blank lines pass; they hold nothing to remove. Cheap tests come first, as
    later ones run only where the earlier ones leave the answer open.
    """
    marks = F.regexp_count(line, F.lit("[#*$%&|<>.!?]"))
    punctuated = line.rlike(SENTENCE_END) & (marks <= F.length(line) * rules.max_mark_share + rules.spare_marks)
    boilerplate = (F.length(line) <= rules.max_boilerplate_chars) & F.lower(line).rlike(BOILERPLATE_PATTERN)
    return (punctuated & ~boilerplate & ~line.rlike(NAVIGATION)) | ~line.rlike(r"[^\x20\x09-\x0D]")


def clean_lines(documents: DataFrame, text: str = "text", rules: LineRules | None = None) -> DataFrame:
    """``documents`` with ``clean_text`` (the lines that pass), ``lost_share`` and ``accepted``.

    A null text stays null and, like a text without words, is not accepted.
    Columns of these three names in the input are replaced.
    """
    rules = rules or LineRules()
    lines = F.split(F.col(text), "\n")
    kept = F.array_join(F.filter(lines, lambda line: line_passes(line, rules)), "\n")
    has_words = F.col(text).rlike(r"[^\x20\x09-\x0D]")
    lost = F.lit(1.0) - F.length("clean_text") / F.length(F.col(text))
    return (
        documents.withColumn("clean_text", kept)
        .withColumn("lost_share", F.when(has_words, lost))
        .withColumn("accepted", F.coalesce(F.col("lost_share") <= rules.max_lost_share, F.lit(False)))
    )


#: Low bits of a window's sort key that hold its position; the others hold its hash.
POSITION_BITS = 26


def _with_repeated_words(documents: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words of ``_words`` in a three-word window found at least twice.

    Each window becomes one integer, its hash above its position. Sorting these
    brings equal windows together in order of position; neighbours with equal
    hashes are compared word by word. The union of the repeated windows is then
    counted in one pass. Each step is a column of its own, so that it is
    computed once and the sorts run on plain integers.
    """
    words, keys, starts = F.col("_words"), F.col("_keys"), F.col("_starts")
    low = (1 << POSITION_BITS) - 1

    def key(word: Column, i: Column) -> Column:
        window_hash = F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        return window_hash.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))

    def same_hash_as_next(x: Column, k: Column) -> Column:
        return F.shiftrightunsigned(x.bitwiseXOR(F.get(keys, k + 1)), POSITION_BITS) == 0

    def positions(x: Column, k: Column) -> Column:
        pair = [key.bitwiseAND(F.lit(low)).cast("int") for key in (x, F.get(keys, k + 1))]
        equal = [F.get(words, pair[0] + n) == F.get(words, pair[1] + n) for n in range(3)]
        return F.when(same_hash_as_next(x, k) & equal[0] & equal[1] & equal[2], F.array(*pair))

    pairs = F.array_compact(F.transform(keys, positions))
    steps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(3)), F.lit(3)))
    windows = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return (
        documents.withColumn("_keys", F.sort_array(F.transform(windows, key)))
        .withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(pairs))))
        .withColumn("n_repeat_words", F.aggregate(steps, F.lit(0), lambda total, step: total + step).cast("long"))
        .drop("_keys", "_starts")
    )


def text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the whole text's word, symbol and repetition counts; all are 0 for a null text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        documents.withColumn("_words", F.array_remove(F.split(whole, SPACE), ""))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    )
    return _with_repeated_words(counted).drop("_words", "_lines")


def quality_verdicts(
    documents: DataFrame, rules: LineRules | None = None, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """One verdict per document: its measures, whether the whole text fails them, and whether it is kept.

    A text with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` percent of them in repeated three-word windows,
    fails. Others are kept if the line rules accept them.
    """
    measured = text_measures(documents.select("doc_id", "text"))
    judged = clean_lines(measured, rules=rules)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("accepted")).alias("kept"),
        "lost_share",
    )
