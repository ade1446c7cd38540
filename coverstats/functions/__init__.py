"""Column expressions shared by the operators. All are built-in Spark SQL expressions."""

from coverstats.functions.ids import customer_key, is_integer_text
from coverstats.functions.text import split_words, utf16_length
from coverstats.functions.vectors import euclidean, finite_vector, vector_element

__all__ = [
    "customer_key",
    "is_integer_text",
    "split_words",
    "utf16_length",
    "euclidean",
    "finite_vector",
    "vector_element",
]
