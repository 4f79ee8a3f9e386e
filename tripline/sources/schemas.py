"""Input table schemas, as ordered mappings of column name to Spark type."""

# A plant's signals in file order: flows (fit), levels (lit), chemistry (ait), pressures (pit),
# and the states of valves (mv), pumps (p) and the lamp (uv).
SIGNALS = """
    fit101 lit101 ait101 mv101 p101 p102 p103
    fit201 lit201 ait201 ait202 mv201 p201 p202 p203 p204
    fit301 lit301 pit301 pit302 mv301 mv302 p301 p302 p303
    fit401 lit401 ait401 pit401 mv401 uv401 p401 p402 p403
    fit501 fit502 ait501 ait502 pit501 pit502 mv501 p501 p502 p503
    fit601 lit601 ait601 pit601 p601 p602 p603
""".split()

TRANSACTION_FIELDS = {
    "txid": "bigint",
    "bookingdate": "timestamp_ntz",
    "issuercountrycode": "string",
    "txvariantcode": "string",
    "bin": "double",
    "amount": "double",
    "currencycode": "string",
    "shoppercountrycode": "string",
    "shopperinteraction": "string",
    "simple_journal": "string",
    "cardverificationcodesupplied": "boolean",
    "cvcresponsecode": "int",
    "creationdate": "timestamp_ntz",
    "accountcode": "string",
    "mail_id": "string",
    "ip_id": "string",
    "card_id": "string",
}

SENSOR_FIELDS = {
    "ts": "timestamp_ntz",
    **dict.fromkeys(SIGNALS, "double"),
    "normal_attack": "string",
}

FLOW_FIELDS = {
    "starttime": "timestamp_ntz",
    "dur": "double",
    "proto": "string",
    "srcaddr": "string",
    "sport": "string",
    "dir": "string",
    "dstaddr": "string",
    "dport": "string",
    "state": "string",
    "stos": "double",
    "dtos": "double",
    "totpkts": "bigint",
    "totbytes": "bigint",
    "srcbytes": "bigint",
    "label": "string",
}

SESSION_FIELDS = {
    "ts": "timestamp_ntz",
    "src_addr": "string",
    "src_port": "int",
    "dst_addr": "string",
    "dst_port": "int",
    "commands": "array<string>",
}

LINE_FIELDS = {"line_id": "bigint", "file_path": "string", "line": "string"}

TABLES = {
    "card_transactions": TRANSACTION_FIELDS,
    "sensor_readings": {
        "reading_id": "bigint",
        "plant_id": "bigint",
        "recording": "string",
        **SENSOR_FIELDS,
    },
    "netflows": {"flow_id": "bigint", "scenario": "int", **FLOW_FIELDS},
    "honeypot_sessions": SESSION_FIELDS,
    "source_ip_lines": {"line_id": "bigint", "line": "string"},
    "transaction_csv_lines": LINE_FIELDS,
    "sensor_csv_lines": LINE_FIELDS,
    "netflow_csv_lines": LINE_FIELDS,
}


def to_ddl(fields: dict[str, str]) -> str:
    """Format the fields as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
