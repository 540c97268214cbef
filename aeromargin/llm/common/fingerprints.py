"""Polynomial fingerprints of sequences, as Spark columns.

Each *lane* is an independent hash that maps ``t0, t1, ...`` to ``t0 + t1 * x + t2 * x**2 + ...``
modulo a prime. Paired with the sequence length, these hashes form a monoid: sequences can be
concatenated, or a prefix removed, using only their fingerprints.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from aeromargin.functions import named_expressions

# The largest prime modulus for which products, and sums of four billion terms, fit in a long.
MERSENNE_31 = (1 << 31) - 1

_DIGIT_BITS = 4


@dataclass(frozen=True)
class FingerprintScheme:
    """A set of independent hash lanes. Changing the number of lanes reseeds all of them."""

    lanes: int = 3
    prime: int = MERSENNE_31

    def columns(self, name: str) -> list[str]:
        """Return the column names for the fingerprint ``name``, one per lane."""
        return [f"{name}_{lane}" for lane in range(self.lanes)]

    def stored(self, name: str, length: str) -> "Fingerprint":
        """Read a fingerprint from its columns. Nulls become 0, the hash of the empty sequence."""
        return Fingerprint(
            self, [f"nvl({column}, 0L)" for column in self.columns(name)], length
        )

    def of_item(self, *fields: str) -> "Fingerprint":
        """Return the fingerprint of a single item made up of ``fields``."""
        hashes = (
            f"xxhash64({self.lanes}, {k}, {', '.join(fields)})"
            for k in range(self.lanes)
        )
        return Fingerprint(
            self, [f"pmod({expr}, {self.prime})" for expr in hashes], "1"
        )

    def times_power(self, value: str, lane: int, exponent: str) -> str:
        """Build SQL for ``value * x**exponent``, using one lookup table per exponent digit.

        A negative exponent performs modular division.
        """
        base = random.Random(f"{self.lanes} {lane}").randrange(2, self.prime)
        for shift in range(0, self.prime.bit_length(), _DIGIT_BITS):
            digits = range(1 << _DIGIT_BITS)
            table = ", ".join(
                f"{pow(base, digit << shift, self.prime)}L" for digit in digits
            )
            digit = f"int(shiftright(pmod({exponent}, {self.prime - 1}), {shift}) & {digits[-1]})"
            value = f"({value}) * array({table})[{digit}] % {self.prime}"
        return value


@dataclass(frozen=True)
class Fingerprint:
    """SQL expressions for a sequence's per-lane hash values and its length."""

    scheme: FingerprintScheme
    values: Sequence[str]
    length: str

    def moved(self, offset: str) -> list[str]:
        """Return this sequence's per-lane contribution when placed at ``offset`` in another."""
        return [
            self.scheme.times_power(value, k, offset)
            for k, value in enumerate(self.values)
        ]

    def followed_by(self, other: "Fingerprint") -> "Fingerprint":
        """Return the fingerprint of this sequence concatenated with ``other``."""
        pairs = zip(self.values, other.moved(self.length))
        values = [f"({left} + {right}) % {self.scheme.prime}" for left, right in pairs]
        return Fingerprint(self.scheme, values, f"({self.length} + {other.length})")

    def after(self, prefix: "Fingerprint") -> "Fingerprint":
        """Return the fingerprint with ``prefix`` removed. The sequence must start with it."""
        pairs = zip(self.values, prefix.values)
        diffs = [
            f"pmod({total} - {head}, {self.scheme.prime})" for total, head in pairs
        ]
        suffix = Fingerprint(self.scheme, diffs, f"({self.length} - {prefix.length})")
        return Fingerprint(
            self.scheme, suffix.moved(f"-({prefix.length})"), suffix.length
        )

    def named(self, name: str) -> list[Column]:
        """Return the hash values as the columns that :meth:`FingerprintScheme.stored` reads."""
        values = (f"int({value})" for value in self.values)
        return named_expressions(**dict(zip(self.scheme.columns(name), values)))
