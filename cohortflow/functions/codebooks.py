"""Fixed category codebooks.

Three codebooks exist: ``MODEL`` (used for training, scoring, the stream and the graph),
``NOTEBOOK`` (the order used by the correlation chart) and ``CARDS`` (card customers).
Matching is exact text; an unmapped value codes to null.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patient codes of the model profile.
MODEL = {
    "gender": {"Male": 0, "Female": 1},
    "ever_married": {"No": 0, "Yes": 1},
    "work_type": {"Never_worked": 0, "children": 1, "Govt_job": 2, "Private": 3, "Self-employed": 4},
    "residence_type": {"Rural": 0, "Urban": 1},
    "smoking_status": {"never smoked": 0, "smokes": 1, "formerly smoked": 2, "Unknown": 3},
}

# Patient codes of the exploratory notebook; they fix the category order of the correlation chart.
NOTEBOOK = {
    "gender": {"Male": 0, "Female": 1},
    "ever_married": {"No": 0, "Yes": 1},
    "work_type": {"Private": 1, "Self-employed": 2, "Govt_job": 3, "children": 4, "Never_worked": 5},
    "residence_type": {"Urban": 0, "Rural": 1},
    "smoking_status": {"formerly smoked": 1, "never smoked": 2, "smokes": 3, "Unknown": 4},
}

# Card-customer codes (marital status has no code 2; 'Unknown' rows are removed before coding).
CARDS = {
    "attrition_flag": {"Attrited Customer": 0, "Existing Customer": 1},
    "gender": {"F": 0, "M": 1},
    "education_level": {"Uneducated": 0, "High School": 1, "Graduate": 2, "College": 3, "Post-Graduate": 4, "Doctorate": 5},
    "marital_status": {"Single": 0, "Married": 1, "Divorced": 3},
    "income_category": {"Less than $40K": 0, "$40K - $60K": 1, "$60K - $80K": 2, "$80K - $120K": 3, "$120K +": 4},
    "card_category": {"Blue": 0, "Silver": 1, "Gold": 2, "Platinum": 3},
}


def encode(c: Column | str, mapping: dict[str, int]) -> Column:
    """Integer code of ``c`` under ``mapping``; null when the value is null or unmapped."""
    col = F.col(c) if isinstance(c, str) else c
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(table, col).cast("int")


def decode(c: Column | str, mapping: dict[str, int]) -> Column:
    """The category that ``c`` codes under ``mapping``; null for a code without one."""
    col = F.col(c) if isinstance(c, str) else c
    table = F.create_map(*[F.lit(x) for label, code in mapping.items() for x in (code, label)])
    return F.try_element_at(table, col)
