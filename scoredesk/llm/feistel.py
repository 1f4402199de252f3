"""A keyed permutation of short integer arrays, implemented as a Spark SQL expression."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
_MAX_CYCLE_WALK_STEPS = 200


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def cycle_walk(
    start: Column,
    permute: Callable[[Column], Column],
    is_valid: Callable[[Column], Column],
) -> Column:
    """Apply ``permute`` until ``is_valid`` holds, giving a permutation of the valid values.

    If a quarter of all values are valid, fewer than one in 10**24 walks exceeds the step limit.
    """

    def make_state(value: Column, done: Column) -> Column:
        return F.struct(value.alias("value"), done.alias("done"))

    def advance(state: Column, _: Column) -> Column:
        next_state = let(
            permute(state.value), lambda value: make_state(value, is_valid(value))
        )
        return F.when(state.done, state).otherwise(next_state)

    initial_state = make_state(start, F.lit(False))
    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_CYCLE_WALK_STEPS), initial_state, advance
    ).value


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network with keyed SHA-256 as its round function.

    The two halves are the even and the odd positions. Each round shifts one half element-wise by
    a hash of the other; undoing the shifts in reverse order restores the input. Each ``domain``
    gives a separate permutation.
    """

    key: str
    domain: str
    inverse: bool = False

    def __call__(self, symbols: Column, radices: Column) -> Column:
        """Permute ``symbols``, where ``0 <= symbols[i] < radices[i]``."""
        round_indices = range(ROUNDS)[:: -1 if self.inverse else 1]
        rounds = F.sequence(F.lit(round_indices[0]), F.lit(round_indices[-1]))
        return let(
            radices,
            lambda moduli: F.aggregate(
                rounds,
                symbols.cast("array<long>"),
                lambda state, n: self._round(state, n, moduli),
            ),
        )

    def _round(self, state: Column, round_idx: Column, radices: Column) -> Column:
        domain_key = F.lit(
            hashlib.sha256(f"{self.domain}|{self.key}".encode()).hexdigest()
        )
        fixed_half = F.filter(state, lambda _, position: position % 2 != round_idx % 2)
        seed_parts = (
            domain_key,
            round_idx,
            F.size(state),
            fixed_half.cast("array<string>"),
        )
        sign = -1 if self.inverse else 1

        def shift_symbol(seed: Column, symbol: Column, position: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, position), 256)
            shift = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
            shifted = F.pmod(symbol + sign * shift, radices[position])
            return F.when(position % 2 == round_idx % 2, shifted).otherwise(symbol)

        return let(
            F.sha2(F.concat_ws("|", *seed_parts), 256),
            lambda seed: F.transform(
                state, lambda symbol, i: shift_symbol(seed, symbol, i)
            ),
        )
