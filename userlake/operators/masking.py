"""Copies of registration records in which nobody is named."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Invented people; any first name goes with any last name.
FIRST_NAMES = ("Alva", "Bento", "Clea", "Davi", "Elba", "Fausto", "Gilda", "Heitor", "Iara", "Jonas", "Lia", "Mauro", "Nina", "Otto", "Rute", "Saulo")
LAST_NAMES = ("Abreu", "Borba", "Castro", "Dutra", "Farias", "Guedes", "Horta", "Junqueira", "Leal", "Moura", "Neves", "Paiva", "Queiroz", "Rangel", "Seixas", "Vidal")


def _digest(secret: str, purpose: str, value: Column) -> Column:
    """64 hex digits that only the secret links to ``value``."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:{purpose}:"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def _number(digest: Column, at: int) -> Column:
    return F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint")


def mask_id(value: Column, secret: str) -> Column:
    """A keyed permutation of all 64-bit ids (a Feistel network of four steps), so
    different ids never meet."""
    left, right = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))
    for step in range(4):
        left, right = right, left.bitwiseXOR(_number(_digest(secret, f"id{step}", right.cast("string")), 1))
    return F.shiftleft(left, 32).bitwiseOR(right)


def mask_registrations(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with invented values for ``id``, ``nome`` and ``email``; one row per input row.

    Equal ids, and addresses and names equal but for letter case, get equal new
    values; different ids and addresses get different ones. Different people may
    share a name, but none keeps theirs. NULL stays NULL. The values depend on the
    secret and the old value alone: a later run with the same secret goes on with them,
    and without it they cannot be traced back."""
    if not secret:
        raise ValueError("masking needs a secret")
    name = F.lower("nome")
    digest = _digest(secret, "nome", name)
    first = F.array(*map(F.lit, FIRST_NAMES))
    last = F.array(*map(F.lit, LAST_NAMES))

    def invented(step: int) -> Column:
        at = [(_number(digest, start) + step) % len(names) for start, names in ((1, FIRST_NAMES), (9, LAST_NAMES))]
        return F.concat_ws(" ", F.get(first, at[0]), F.get(last, at[1]))

    return df.withColumns(
        {
            "id": mask_id(F.col("id"), secret),
            "nome": F.when(name.isNotNull(), F.when(F.lower(invented(0)) != name, invented(0)).otherwise(invented(1))),
            "email": F.concat(_digest(secret, "email", F.lower("email")), F.lit("@example.com")),
        }
    )
