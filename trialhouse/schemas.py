"""Column names and explicit schemas. The library never uses schema inference on its inputs."""

KEY_COLUMN = "nct_id"
ATTRIBUTE_COLUMNS = (
    "condition",
    "brief_title",
    "overall_status",
    "study_type",
    "start_date",
    "location_country",
    "last_update_post_date",
)
LOADED_AT = "_loaded_at"
STUDY_COLUMNS = (KEY_COLUMN, *ATTRIBUTE_COLUMNS)
TRIAL_COLUMNS = (*STUDY_COLUMNS, LOADED_AT)
DATE_COLUMNS = ("start_date", "last_update_post_date")

# Sort key for the rows of a study. Stored rows have a null load_id and nulls sort first, so a
# loaded row sorts after a stored row with the same timestamp.
LOAD_ORDER_COLUMNS = (LOADED_AT, "load_id", "row_no")
LOAD_ORDER_SCHEMA = f"{LOADED_AT} timestamp, load_id bigint, row_no int"

STUDY_SCHEMA = ", ".join(f"{name} string" for name in STUDY_COLUMNS)
STAGED_SCHEMA = ", ".join(
    f"{name} {'date' if name in DATE_COLUMNS else 'string'}" for name in STUDY_COLUMNS
)

TRIALS_SCHEMA = f"{STUDY_SCHEMA}, {LOADED_AT} timestamp"
LOAD_RUNS_SCHEMA = (
    "load_id bigint, search_id bigint, attempt int, loaded_at timestamp, "
    "query_condition string, query_location string, page_size int, max_pages string"
)
STUDY_PAGES_SCHEMA = (
    "load_id bigint, page_no int, page_token string, http_status int, body string, "
    "landed_at timestamp"
)
CSV_LINES_SCHEMA = "load_id bigint, line_no int, csv_text string"
LOAD_ROWS_SCHEMA = f"load_id bigint, row_no int, {TRIALS_SCHEMA}, landed_at timestamp"
FILTER_STATES_SCHEMA = (
    "filter_id bigint, as_of date, start_month date, end_month date, statuses array<string>, "
    "study_types array<string>, countries array<string>, search_text string"
)
COUNTRY_PLACES_SCHEMA = "country string, place string"

# The subset of a registry document that is parsed. Fields whose handling depends on their JSON
# type are declared as variants.
STUDY_DOCUMENT_SCHEMA = """struct<protocolSection: struct<
    identificationModule: struct<nctId: string, briefTitle: string>,
    statusModule: struct<
        overallStatus: string,
        startDateStruct: struct<date: variant>,
        lastUpdateSubmitDate: variant>,
    designModule: struct<studyType: string>,
    conditionsModule: struct<conditions: variant>,
    contactsLocationsModule: struct<locations: array<struct<country: string>>>>>"""

# Common pre-validation schema for all load formats. A part is a page, a CSV line or a flat row.
# A part with no studies keeps a placeholder row with a null study_no, so its load is still tracked.
BATCH_SCHEMA = f"load_id bigint, part_no int, readable boolean, has_next boolean, study_no int, {TRIALS_SCHEMA}"

# Trial state maintained by upserts. Page loads can arrive late or turn out to be invalid, so their
# rows also record either the load that first inserted the key (`inserted_by`) or the row that
# existed before any page load (`original`).
WRITTEN_TRIAL_SCHEMA = f"{TRIALS_SCHEMA}, load_id bigint"
CURRENT_TRIAL_SCHEMA = (
    f"{WRITTEN_TRIAL_SCHEMA}, inserted_by struct<{LOADED_AT} timestamp, load_id bigint>, "
    f"original struct<{WRITTEN_TRIAL_SCHEMA}>"
)
