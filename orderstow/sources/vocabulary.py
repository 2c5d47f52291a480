"""Configured values for the six categorical order columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderstow.session import collect_at_most

CATEGORICAL_COLUMNS = (
    "product_category",
    "product_name",
    "country",
    "city",
    "payment_method",
    "order_status",
)

# Maps each child column to the parent column that determines its allowed values.
PARENT_COLUMNS = {"product_name": "product_category", "city": "country"}

# Value lists are configuration and are embedded in the query plan as literals, so their size is limited.
MAX_ENTRIES = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """Allowed categorical values: flat lists by column in ``values``, and by column and parent in ``children``."""

    values: Mapping[str, Sequence[str]]
    children: Mapping[str, Mapping[str, Sequence[str]]]

    @classmethod
    def from_table(cls, value_lists: DataFrame) -> "Vocabulary":
        """Build a vocabulary from ``(list_name, parent_value, list_value)`` rows, ignoring row order and duplicates."""
        entries = value_lists.select("list_name", "parent_value", "list_value")
        values = {
            name: set() for name in CATEGORICAL_COLUMNS if name not in PARENT_COLUMNS
        }
        children = {name: {} for name in PARENT_COLUMNS}
        for name, parent, value in collect_at_most(
            entries, MAX_ENTRIES, "value list entries"
        ):
            if name in values:
                values[name].add(value)
            elif name in children and parent is not None:
                children[name].setdefault(parent, set()).add(value)
        return cls(
            _sorted_lists(values),
            {name: _sorted_lists(value_sets) for name, value_sets in children.items()},
        )


def _sorted_lists(value_sets: Mapping[str, set[str]]) -> dict[str, list[str]]:
    return {key: sorted(value_sets[key]) for key in sorted(value_sets)}


# Default product catalogue and locations, used when no value lists are provided.
_PRODUCTS = {
    "Electronics": ["Laptop", "Smartphone", "Headphones", "Tablet", "Camera"],
    "Clothing": ["T-Shirt", "Jeans", "Dress", "Jacket", "Shoes"],
    "Home & Garden": ["Lamp", "Chair", "Table", "Cushion", "Vase"],
    "Sports": ["Ball", "Racket", "Weights", "Yoga Mat", "Bicycle"],
    "Books": ["Novel", "Textbook", "Comic", "Magazine", "Encyclopedia"],
    "Toys": ["Action Figure", "Puzzle", "Board Game", "Doll", "LEGO Set"],
    "Beauty": ["Lipstick", "Perfume", "Shampoo", "Cream", "Nail Polish"],
    "Food": ["Coffee", "Tea", "Chocolate", "Snacks", "Pasta"],
    "Automotive": ["Oil", "Tires", "Battery", "Filter", "Cleaner"],
}
_CITIES = {
    "USA": ["New York", "Los Angeles", "Chicago", "Houston"],
    "UK": ["London", "Manchester", "Birmingham", "Liverpool"],
    "Germany": ["Berlin", "Munich", "Hamburg", "Frankfurt"],
    "France": ["Paris", "Lyon", "Marseille", "Toulouse"],
    "Japan": ["Tokyo", "Osaka", "Kyoto", "Nagoya"],
    "China": ["Beijing", "Shanghai", "Guangzhou", "Shenzhen"],
    "Brazil": ["Sao Paulo", "Rio de Janeiro", "Brasilia", "Salvador"],
    "India": ["Mumbai", "Delhi", "Bangalore", "Chennai"],
}
STANDARD_VOCABULARY = Vocabulary(
    values={
        "product_category": list(_PRODUCTS),
        "country": list(_CITIES),
        "payment_method": [
            "Credit Card",
            "Debit Card",
            "PayPal",
            "Bank Transfer",
            "Cash on Delivery",
        ],
        "order_status": ["Pending", "Processing", "Shipped", "Delivered", "Cancelled"],
    },
    children={"product_name": _PRODUCTS, "city": _CITIES},
)
