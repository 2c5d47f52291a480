"""Deterministic pseudorandom values derived from a seed, the row key and the draw name.

``rand()`` depends on partitioning. A hash does not, so results are reproducible across clusters and task
retries. Draws with different names are independent.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstow.functions.columns import array_literal, quoted

# Ten base-36 digits use under 52 bits of a 64-bit hash, which keeps modulo bias below 0.1%.
_CHARACTERS_PER_HASH = 10

# Number of evenly spaced values in [0, 1) that a double can represent exactly.
_UNIFORM_RESOLUTION = 2**53


@dataclass(frozen=True)
class SeededSampler:
    seed: int | str
    row_key: str = "id"

    def below(self, name: str, upper_bound: int | Column) -> Column:
        """Sample an integer in ``[0, upper_bound)``."""
        salt = int.from_bytes(
            hashlib.blake2b(f"{self.seed}/{name}".encode(), digest_size=7).digest()
        )
        hash_sql = f"xxhash64({salt}L, {quoted(self.row_key)})"
        return (
            F.expr(f"pmod({hash_sql}, {upper_bound})")
            if isinstance(upper_bound, int)
            else F.pmod(F.expr(hash_sql), upper_bound)
        )

    def integer(self, name: str, min_value: int, max_value: int) -> Column:
        return (self.below(name, max_value - min_value + 1) + min_value).cast("int")

    def amount(self, name: str, min_value: int, max_value: int) -> Column:
        """Sample a number with two decimal places."""
        return self.integer(name, min_value * 100, max_value * 100) / 100

    def fraction(self, name: str) -> Column:
        """Sample a uniform value in ``[0, 1)``."""
        return self.below(name, _UNIFORM_RESOLUTION) / _UNIFORM_RESOLUTION

    def element(self, name: str, array: Column) -> Column:
        return F.get(array, self.below(name, F.size(array)).cast("int"))

    def choice(
        self, name: str, values: Sequence, element_type: str = "string"
    ) -> Column:
        return F.get(
            array_literal(values, element_type),
            self.below(name, len(values)).cast("int"),
        )

    def text(self, name: str, length: int) -> Column:
        """Sample a string of ``length`` characters from A-Z and 0-9."""
        chunks = []
        for start in range(0, length, _CHARACTERS_PER_HASH):
            width = min(_CHARACTERS_PER_HASH, length - start)
            chunks.append(
                F.lpad(
                    F.conv(self.below(f"{name}/{start}", 36**width), 10, 36), width, "0"
                )
            )
        return F.concat(*chunks) if len(chunks) > 1 else chunks[0]

    def sometimes_null(self, name: str, null_rate: float, value: Column) -> Column:
        return F.when(
            self.below(f"{name}/null", _UNIFORM_RESOLUTION)
            >= round(null_rate * _UNIFORM_RESOLUTION),
            value,
        )
