"""Strict parsing of landing CSV files for the fact tables.

Spark's CSV reader is too permissive for ledger data: it pads short lines, rounds extra decimals and
parses `1e3` as an amount. Here a line is accepted only if every field matches its declared format.
A single regex validates the whole line, so only rejected lines need further diagnosis.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.sources.schemas import AMOUNT_TYPE, SCHEMAS

# Regex that a non-empty field of each type must match. Unlisted types accept any text.
TYPE_PATTERNS = {
    "bigint": "[0-9]{8}",
    "int": "-?[0-9]{1,9}",
    AMOUNT_TYPE: r"-?[0-9]{1,13}(?:\.[0-9]{1,2})?",
    "decimal(12,6)": r"(?=[0-9.]*[1-9])[0-9]{1,6}(?:\.[0-9]{1,6})?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i:true|false)",
}
CSV_FIELD_PATTERN = '(?:"[^"]*+"|[^",]*+)'


@dataclass(frozen=True, eq=False)
class Feed:
    """A CSV feed definition. Its fields are the target table's columns, in order, excluding `_loaded_at`."""

    name: str
    table: str
    required: tuple[str, ...]
    quoted: bool = False
    text_forms: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in SCHEMAS[self.table].items()
            if name != "_loaded_at"
        }

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    def files(self, landing_df: DataFrame) -> DataFrame:
        """Return one row per file with a header check. Fields are parsed by position, so mismatches need review."""
        header_matches = F.replace("line_text", F.lit('"')) == self.header
        return landing_df.filter("line_no = 1").select(
            "file_name", "received_at", header_matches.alias("header_matches")
        )

    def accepted(self, landing_df: DataFrame) -> DataFrame:
        """Parse valid data lines into typed rows, using the file's arrival time as `_loaded_at`."""
        valid_df = landing_df.filter(
            (F.col("line_no") > 1) & self._well_formed()
        ).withColumn("fields", self._fields())
        typed_columns = [
            self._value(name).cast(data_type).alias(name)
            for name, data_type in self.columns.items()
        ]
        return valid_df.select(
            "line_id",
            "file_name",
            *typed_columns,
            F.col("received_at").alias("_loaded_at"),
        )

    def rejected(self, landing_df: DataFrame) -> DataFrame:
        """Return malformed data lines, each with its first failed check as `reject_reason`."""
        invalid_df = landing_df.filter(
            (F.col("line_no") > 1) & ~self._well_formed()
        ).withColumn("fields", self._fields())
        is_missing_required = F.array_contains(
            F.array(*(self._value(name).isNull() for name in self.required)), True
        )
        reason = (
            F.when(F.col("fields").isNull(), "bad_quotes")
            .when(F.size("fields") != len(self.columns), "field_count")
            .when(is_missing_required, "missing_id")
            .otherwise("bad_value")
            .alias("reject_reason")
        )
        return invalid_df.select(
            "line_id", "file_name", "line_no", "line_text", reason, "received_at"
        )

    def _well_formed(self) -> Column:
        line_text = F.col("line_text")
        is_valid = line_text.rlike(
            r"\A" + ",".join(self._pattern(name) for name in self.columns) + r"\z"
        )
        for position, data_type in enumerate(self.columns.values()):
            if data_type == "date":
                date_field = F.get(self._fields(), position)
                is_valid &= (date_field == "") | date_field.try_cast("date").isNotNull()
        return is_valid

    def _pattern(self, name: str) -> str:
        pattern = self.text_forms.get(name) or TYPE_PATTERNS.get(self.columns[name])
        quantifier = "" if name in self.required else "?"
        if not self.quoted:
            return f"(?:{pattern or '[^,]++'}){quantifier}"
        quoted_pattern, unquoted_pattern = (
            (pattern, pattern) if pattern else ('[^"]++', '[^",]++')
        )
        return (
            f'(?:"(?:{quoted_pattern}){quantifier}"|(?:{unquoted_pattern}){quantifier})'
        )

    def _fields(self) -> Column:
        """Split the line into an array of fields, or return null if its quoting is malformed."""
        line_text = F.col("line_text")
        if not self.quoted:
            return F.split(line_text, ",")
        fields = F.regexp_extract_all(
            F.concat(line_text, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),"), 1
        )
        return F.when(
            line_text.rlike(rf"\A(?:{CSV_FIELD_PATTERN},)*+{CSV_FIELD_PATTERN}\z"),
            fields,
        )

    def _value(self, name: str) -> Column:
        field_expr = f"get(fields, {list(self.columns).index(name)})"
        if self.quoted:
            field_expr = f"""btrim({field_expr}, '"')"""
        return F.expr(f"nullif({field_expr}, '')")


REVENUE_FEED = Feed("revenue", "fact_revenue", required=("transaction_id",))
OPEX_FEED = Feed(
    "opex", "fact_opex", required=("cost_center_id", "date_key"), quoted=True
)
FX_FEED = Feed(
    "fx",
    "fact_fx_rates",
    required=("currency_pair", "rate_date", "rate"),
    text_forms={"currency_pair": "[A-Z]{3}/[A-Z]{3}"},
)
FEEDS = (REVENUE_FEED, OPEX_FEED, FX_FEED)
