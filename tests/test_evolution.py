"""Schema evolution must not depend on the order in which files arrive."""

from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from landfall.errors import LoadError
from landfall.sources.evolution import evolve


def schema(**types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


INTEGER_TYPES = st.sampled_from([ShortType(), IntegerType(), LongType()])
COMPATIBLE_TYPES = {
    "count": INTEGER_TYPES,
    "Rate": st.sampled_from([FloatType(), DoubleType()]),
    "price": st.builds(DecimalType, st.integers(6, 20), st.integers(0, 6)),
    "list": st.builds(ArrayType, INTEGER_TYPES, st.booleans()),
}
FOOTERS = st.fixed_dictionaries({}, optional=COMPATIBLE_TYPES).map(
    lambda types: schema(**types)
)


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(FOOTERS, max_size=5))
def test_schema_evolution_is_order_independent_and_idempotent(footers):
    forward_schema, reverse_schema = (
        reduce(evolve, order, StructType()) for order in (footers, footers[::-1])
    )
    assert set(forward_schema) == set(reverse_schema)
    assert all(evolve(forward_schema, footer) == forward_schema for footer in footers)


def test_preserves_column_order_and_evolves_nested_fields():
    old = schema(kept=StringType(), items=ArrayType(schema(a=IntegerType())))
    new = schema(
        ITEMS=ArrayType(schema(b=StringType(), A=LongType())), Added=StringType()
    )
    expected_items_type = ArrayType(schema(a=LongType(), b=StringType()))
    assert evolve(old, new) == schema(
        kept=StringType(), items=expected_items_type, added=StringType()
    )


@pytest.mark.parametrize(
    ("old", "new"),
    [
        (schema(a=LongType()), schema(a=DoubleType())),
        (schema(a=DecimalType(38, 0)), schema(a=DecimalType(5, 2))),
        (schema(), schema(a=LongType(), A=LongType())),
    ],
)
def test_rejects_lossy_schema_changes(old, new):
    with pytest.raises(LoadError):
        evolve(old, new)
