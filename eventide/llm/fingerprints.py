"""Merkle fingerprints of documents.

A text is cut into sections (at blank lines), sections into paragraphs (at line ends), and
paragraphs into sentences, or into ``PIECE`` characters where there are none. A sentence's digest is a
leaf. A paragraph's digest is taken over its leaves, a section's over its paragraphs' digests, and the
root over the sections'. Joining the parts gives the text back, so equal roots mean equal texts. Where
roots differ, comparing digests from the top finds the sections and paragraphs that were edited
without reading the texts again, and the share of leaves that both trees hold says how alike they are.

All of it is built-in column functions. Null text is treated as empty.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = 160
# Cuts fall between characters, so that none is lost.
PIECE_END = r"(?<=[.!?] )|(?<=\G(?s:.{%d}))" % PIECE
NOTHING = hashlib.sha256(b"").hexdigest()


def _over(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def sections(text: Column) -> Column:
    """The levels of the tree below the root: sections with their paragraphs and those with their leaves."""
    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda s: F.transform(
        F.split(s, "\n"), lambda p: F.transform(F.split(p, PIECE_END), lambda x: F.sha2(x, 256))))
    paragraphs = F.transform(leaves, lambda s: F.transform(
        s, lambda x: F.struct(_over(x).alias("digest"), x.alias("leaves"))))
    return F.transform(paragraphs, lambda p: F.struct(_over(p["digest"]).alias("digest"), p.alias("paragraphs")))


def root(sections: Column) -> Column:
    """The fingerprint: the digest over the sections' digests, in hex."""
    return _over(sections["digest"])


def leaves(sections: Column) -> Column:
    """The tree's distinct leaves, without those of empty lines."""
    found = F.flatten(F.transform(sections, lambda s: F.flatten(s["paragraphs"]["leaves"])))
    return F.array_remove(F.array_distinct(found), NOTHING)


def likeness(a: Column, b: Column) -> Column:
    """How much of the trees with sections ``a`` and ``b`` agrees, from 0 to 1; 1 only if their roots are equal."""
    own, other = leaves(a), leaves(b)
    total = F.greatest(F.size(own) + F.size(other), F.lit(1))
    shared = 2.0 * F.size(F.array_intersect(own, other)) / total
    return F.when(root(a) == root(b), 1.0).otherwise(F.least(shared, 1 - 1.0 / (total + 1)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """(section, paragraph) positions, from 0, at which the sections
    ``b`` differ from the sections ``a``.

    Branches with equal digests are skipped whole. A branch that only one side has
    counts as edited.
    """
    def at(xs: Column, i: Column) -> Column:
        return F.get(xs, i)

    def differing(x: Column, y: Column, same) -> Column:
        longest = F.greatest(F.coalesce(F.size(x), F.lit(0)), F.coalesce(F.size(y), F.lit(0)))
        return F.filter(F.sequence(F.lit(0), longest - 1), lambda i: ~same(at(x, i), at(y, i)))

    def inside(i: Column) -> Column:
        x, y = at(a, i)["paragraphs"], at(b, i)["paragraphs"]
        return F.transform(differing(x, y, lambda p, q: p["digest"].eqNullSafe(q["digest"])),
                           lambda j: F.struct(i.alias("section"), j.alias("paragraph")))

    return F.flatten(F.transform(differing(
        a, b, lambda s, t: s["digest"].eqNullSafe(t["digest"])), inside))
