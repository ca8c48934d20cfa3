"""Document fingerprints from what follows common words.

Headings, menus and boilerplate hold few articles and prepositions; running text is full of them.
Each of them is an anchor, and the two content words after it make a signature. The set of its
signatures is a document's fingerprint, and the overlap of two sets says how alike their texts are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Articles, prepositions and the like in English, French, German and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
au aux ce dans des du elle en est et il la le les ne par pas pour que qui sur un une
als auf das dem den der des die ein eine er für ist mit nicht sich sie und von zu
al como con de del el es las lo los más no para por se su una y
""".split()


def signatures(text: Column, anchors: list[str] = ANCHORS) -> Column:
    """The distinct signatures of a whole text as sorted integers; null and blank texts have none.

    Case and punctuation don't count. The start of a text is an anchor too, so every text with a
    word in it has a signature.
    """
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")
    # Runs of anchors become one mark; words are separated by single blanks.
    common = rf"(?:{'|'.join(sorted(set(anchors)))})(?= |$)"
    marked = F.regexp_replace(
        F.concat(F.lit("\x01 "), F.trim(words)), f"(?<= ){common}(?: {common})*+", "\x01"
    )
    chains = F.regexp_extract_all(
        marked, F.lit(r"\x01 (?=([^ \x01]+(?: (?:\x01 )?[^ \x01]+)?))"), F.lit(1)
    )
    return F.array_sort(
        F.array_distinct(F.transform(chains, lambda c: F.hash(F.replace(c, F.lit("\x01 "), F.lit("")))))
    )


def fingerprint(signatures: Column) -> Column:
    """The signatures as text: comma-separated, empty where there are none."""
    return F.array_join(signatures.cast("array<string>"), ",")


def likeness(a: Column, b: Column) -> Column:
    """The share of the signatures of two texts that both have (Jaccard), from 0 to 1.

    Two empty sets are alike.
    """
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, 1.0).otherwise(common / either)
