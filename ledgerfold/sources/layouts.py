"""Column layouts of the bank's tables."""

# Each table's columns in source field order. The first column is the primary key.
TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "account": {
        "account_id": "bigint",
        "district_id": "bigint",
        "frequency": "string",
        "date": "date",
    },
    "card": {
        "card_id": "bigint",
        "disp_id": "bigint",
        "type": "string",
        "issued": "timestamp",
    },
    "client": {
        "client_id": "bigint",
        "birth_number": "string",
        "district_id": "bigint",
    },
    "disp": {
        "disp_id": "bigint",
        "client_id": "bigint",
        "account_id": "bigint",
        "type": "string",
    },
    "district": {
        "a1": "bigint",
        "a2": "string",
        "a3": "string",
        "a4": "int",
        "a5": "int",
        "a6": "int",
        "a7": "int",
        "a8": "int",
        "a9": "int",
        "a10": "double",
        "a11": "int",
        "a12": "string",
        "a13": "double",
        "a14": "int",
        "a15": "string",
        "a16": "int",
    },
    "loan": {
        "loan_id": "bigint",
        "account_id": "bigint",
        "date": "date",
        "amount": "double",
        "duration": "double",
        "payments": "double",
        "status": "string",
    },
    "order": {
        "order_id": "bigint",
        "account_id": "bigint",
        "partner_ref": "string",
        "amount": "double",
        "k_symbol": "string",
    },
    "trans": {
        "trans_id": "bigint",
        "account_id": "bigint",
        "date": "date",
        "type": "string",
        "operation": "string",
        "amount": "double",
        "balance": "double",
        "k_symbol": "string",
        "partner_id": "bigint",
        "partner_ref": "string",
        "memo": "string",
        "posted_at": "timestamp",
    },
}

# Columns stored as unparsed strings in the bank's Parquet extracts.
RAW_TEXT_COLUMNS = ("date", "issued")

LINES_SCHEMA = (
    "line_id bigint, table_name string, file_name string, line_no bigint, line string"
)
REQUESTS_SCHEMA = "request_id bigint, client_id bigint, account_id bigint, loan_id bigint, event_timestamp timestamp"


def id_column(table: str) -> str:
    """Return the name of the table's primary key column."""
    return next(iter(TABLE_SCHEMAS[table]))


def get_extract_schema(table: str) -> str:
    """Return the schema of a table's Parquet extract as a DDL string."""
    dtypes = {
        name: "string" if name in RAW_TEXT_COLUMNS else dtype
        for name, dtype in TABLE_SCHEMAS[table].items()
    }
    return ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
