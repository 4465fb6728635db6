"""Parse batches of headerless CSV with one record per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    inline_outer,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from trialhouse.operators.flatten import blank_to_null
from trialhouse.schemas import STUDY_SCHEMA, STUDY_COLUMNS

# A field is either quoted, with inner quotes doubled, or contains no quotes, commas or line breaks.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(STUDY_COLUMNS)) + r"\z"


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Parse ``csv_text``, replacing it with a ``well_formed`` flag and the eight study columns.

    Spark's parser silently repairs unclosed and stray quotes, so records are validated first.
    Malformed records get null in all eight columns. Empty fields are null, quoted or not.
    """
    text = col("csv_text")
    passthrough_columns = [name for name in lines.columns if name != "csv_text"]
    # from_csv uses these two characters as internal sentinels and would drop them.
    has_sentinel = text.contains("\x00") | text.contains("\uffff")
    fields = when(has_sentinel, _extract_fields(text)).otherwise(
        from_csv(text, STUDY_SCHEMA, {"escape": '"'})
    )
    return (
        lines.withColumn(
            "well_formed", coalesce(text.rlike(_RECORD_PATTERN), lit(False))
        )
        .withColumn("fields", when(col("well_formed"), fields))
        .select(*passthrough_columns, "well_formed", inline_outer(array("fields")))
        .transform(blank_to_null)
    )


def _extract_fields(text: Column) -> Column:
    def extract_unquoted(group: int) -> Column:
        return regexp_replace(
            regexp_extract(text, _RECORD_PATTERN, group), r'\A"|"("?)', "$1"
        )

    return struct(
        *(
            extract_unquoted(group).alias(name)
            for group, name in enumerate(STUDY_COLUMNS, 1)
        )
    )
