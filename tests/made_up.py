"""Small test tables covering edge cases. All payments, addresses and malformed lines are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tripline.sources.schemas import FLOW_FIELDS, SIGNALS, TABLES, TRANSACTION_FIELDS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# This local time does not exist in the tests' time zone because of daylight saving time.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def to_table(name: str, rows: list[dict]) -> pa.Table:
    fields = [(column, ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to Parquet with its rows in random order."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        order = np.random.default_rng(0).permutation(len(rows))
        pq.write_table(to_table(name, rows).take(order), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_random_picker(seed: int):
    rng = np.random.default_rng(seed)
    return rng, lambda *options: options[rng.integers(len(options))]


def _inject_nulls(rows: list[dict], columns: list[str], stride: int) -> None:
    for i, row in enumerate(rows[::stride]):
        row[columns[i % len(columns)]] = None


def transactions() -> list[dict]:
    """Generate payments where large amounts are mostly fraud and a third share the same features."""
    rng, pick = _make_random_picker(1)
    rows = []
    for i in range(600):
        amount = float(rng.integers(0, 60) * 500)
        is_fraud = rng.random() < (0.9 if amount > 25_000 else 0.02)
        row = {
            "txid": 2**40 + 7 * i,
            "bookingdate": DST_GAP_TIME,
            "issuercountrycode": pick("AA", "BB", "bb", "Ａ", "😀", ""),
            "txvariantcode": pick("gold", "gold ", "plain"),
            "bin": float(990_000 + rng.integers(4)),
            "amount": amount,
            "currencycode": pick("XAA", "XBB") if i != 301 else "XRARE",
            "shoppercountrycode": pick("AA", "CC"),
            "shopperinteraction": "Online",
            "cardverificationcodesupplied": pick(True, False),
            "cvcresponsecode": int(rng.integers(7)),
            "creationdate": DST_GAP_TIME
            + timedelta(hours=int(rng.integers(-300, 600))),
            "accountcode": pick("Shop", "Échoppe"),
            "mail_id": (
                pick(f"email{i}", "email1e+05", "email7.9") if i % 17 else "emailNA"
            ),
            "ip_id": f"ip{rng.integers(50)}" if i % 41 else "ip",
            "card_id": pick(f"card{rng.integers(90)}", "card1e+05", "card100000"),
        }
        if i % 3 == 0:
            row = (rows[0] if rows else row) | {
                "txid": row["txid"],
                "creationdate": DST_GAP_TIME,
            }
            row["amount"], is_fraud = 1_000.0, i % 60 == 0
        outcome = "Refused" if i % 11 == 5 else "Settled"
        if is_fraud:
            outcome = pick(*["Chargeback"] * 9, "Held")
        rows.append(row | {"simple_journal": outcome})
    non_nullable = ("txid", "amount", "creationdate", "simple_journal")
    _inject_nulls(
        rows[1:], [name for name in TRANSACTION_FIELDS if name not in non_nullable], 19
    )
    return rows + rows[5:300:10] + [rows[2]] * 40


def _make_plant_readings(
    plant_id: int, length: int, attack_start: int | None, still: bool = False
) -> list[dict]:
    rng = np.random.default_rng(plant_id)
    steps = np.arange(length)
    latent_factors = np.cumsum(rng.normal(size=(length, 3)), axis=0) / 30
    latent_factors[:, 0] += 3 * np.sin(steps * 2 * np.pi / 3600)
    values = np.ones((length, len(SIGNALS)))
    if not still:
        values[:, :8] = 500 + latent_factors @ rng.normal(size=(3, 8))
        values[:, :8] += rng.normal(size=(length, 8)) / 20
        values[:, 8] = steps // 700 % 2
        values[:, 9] = steps // 500 % 3
        values[:, 10] = np.where(steps % 97 == 0, np.nan, steps // 800 % 2)
        values[:, 11] = np.nan
        values[:, 12] = 0.1
        values[1_700:2_800, 7] = np.nan
    is_attack = np.zeros(length, bool)
    if attack_start is not None:
        is_attack = (steps >= attack_start) & ((steps - attack_start) % 2_000 < 300)
        values[is_attack, :3] += 40 * rng.normal(size=3)
        values[is_attack, 13] = steps[is_attack]
        values[attack_start:, 6] = 0.7
    return [
        dict(zip(SIGNALS, np.where(np.isnan(values[step]), None, values[step])))
        | {
            "reading_id": 2**35 + 10 * step + plant_id,
            "plant_id": plant_id,
            "recording": "normal" if step < 0.6 * length else "attack",
            "ts": DST_GAP_TIME + timedelta(seconds=step) if step % 500 else None,
            "normal_attack": ["Normal", None, "Attack", "A ttack"][
                2 * is_attack[step] + step % 2
            ],
        }
        for step in range(length)
    ]


def readings() -> list[dict]:
    """Generate five plant series: long, attack-free, attacked from the start, constant and short."""
    return [
        *_make_plant_readings(1, 13_000, 9_701),
        *_make_plant_readings(2, 3_700, None),
        *_make_plant_readings(3, 40, 0),
        *_make_plant_readings(4, 600, 500, still=True),
        *_make_plant_readings(5, 700, 650),
    ]


def flows() -> list[dict]:
    """Generate skewed flows, a third from one bot. Scenario 3 has no bot; scenario 9 has one flow."""
    rng, pick = _make_random_picker(2)
    rows = []
    for i in range(1_500):
        scenario = 1 + i // 500
        is_bot = scenario < 3 and i % 5 < 3
        packets = int(rng.integers(1, 4) if is_bot else rng.pareto(1.0) * 5 + 1)
        label = pick(
            *["flow=From-Normal-Web"] * 5, "flow=To-Botnet", "flow=from-botnet"
        )
        rows.append(
            {
                "flow_id": 2**36 + 3 * i,
                "scenario": scenario,
                "starttime": DST_GAP_TIME + timedelta(seconds=i // 2),
                "dur": pick(0.0, -0.0, 0.5, float(rng.exponential(3))),
                "proto": pick("tcp", "udp") if scenario != 2 else pick("tcp", "icmp"),
                "srcaddr": (
                    pick(*["10.0.0.1"] * 9, "10.0.1.2")
                    if is_bot
                    else f"10.0.1.{rng.integers(9)}"
                ),
                "sport": pick(
                    str(rng.integers(1024, 1060)), "0x0303", "80", "0x0050", "www"
                ),
                "dir": pick("   ->", "  <->", "->"),
                "dstaddr": f"192.0.2.{rng.integers(4 if is_bot else 60)}",
                "dport": (
                    pick("25", "6697", "25")
                    if is_bot
                    else pick("80", "0x0050", "443", "025")
                ),
                "state": (
                    pick("CON", "S_") if is_bot else pick("CON", "FSPA_FSPA", "con", "")
                ),
                "stos": 0.0,
                "dtos": None,
                "totpkts": packets,
                "totbytes": packets * pick(60, 90, 1_400),
                "srcbytes": packets * pick(30, 60),
                "label": "flow=From-Botnet-Mail" if is_bot else label,
            }
        )
    _inject_nulls(rows[1:], list(FLOW_FIELDS), 23)
    template = rows[0] | {"scenario": 2}
    extra_rows = [
        template | {"srcaddr": host} for host in ["10.0.2.1", "2001:db8::1"] * 3
    ]
    extra_rows += [template | {"totbytes": 2**34}, template | {"totbytes": 0}]
    extra_rows += [template | {"scenario": 9, "srcaddr": "10.0.9.9"}]
    return rows + [row | {"flow_id": 2**37 + i} for i, row in enumerate(extra_rows)]


def _random_ip_address(rng: np.random.Generator) -> str:
    rank = int(rng.zipf(1.3)) % 5_000
    return f"198.18.{rank // 250}.{rank % 250}"


def sessions() -> list[dict]:
    rng, pick = _make_random_picker(3)
    rows = [
        {
            "ts": DST_GAP_TIME + timedelta(minutes=int(rng.integers(-2_000, 2_000))),
            "src_addr": (
                _random_ip_address(rng) if i % 40 else pick(None, "", "2001:db8::7 ")
            ),
            "commands": pick(None, [], ["ls"]),
        }
        for i in range(1_200)
    ]
    return rows + [rows[1]] * 600


def address_lines() -> list[dict]:
    rng, pick = _make_random_picker(4)
    lines = [_random_ip_address(rng) + pick("", "\r", "\r") for _ in range(3_000)]
    lines += ["", "\r", "\r\r", "198.18.0.1 \r", "2001:db8::7 "]
    return [{"line_id": 2**33 + 5 * i, "line": line} for i, line in enumerate(lines)]


def _make_line_variants(valid_line: str, *replacements: tuple[str, str]) -> list[str]:
    """Return the line, a CR-terminated copy, common malformed variants and one per replacement."""
    malformed = ["", "\r", " ", valid_line[:30], valid_line + ",extra"]
    return [
        valid_line,
        valid_line + "\r",
        *malformed,
        *(valid_line.replace(old, new, 1) for old, new in replacements),
    ]


def payment_files() -> dict[str, list[str]]:
    header = ",".join(TRANSACTION_FIELDS)
    valid_line = (
        "17,2024-03-11 00:00:00,AA,gold,990001,2495,XAA,BB,Online,Settled,TRUE,1,"
    )
    valid_line += "2024-03-10 02:30:00,Shop,email1,ip2,card3"
    lines = _make_line_variants(
        valid_line,
        *(("990001", text) for text in ("NA", "", "#ERR", "9.9e5")),
        *(("Shop", text) for text in ('"Shop', " NA ", "NA", "", "a\\b")),
        *(("TRUE", text) for text in ("FALSE", "NA", "yes")),
        *(("2024-03-10 02:30:00", text) for text in ("2024-02-30 10:00:00", "NA", "?")),
        *(("17,", text) for text in ("1x7,", "#ERR,", ",")),
        ("Settled", "Chargeback"),
    )
    return {
        "pay/a.csv": [header, *lines, header],
        "pay/b.csv": ["", valid_line],
        "pay/c.csv": [valid_line],
    }


def recording_files() -> dict[str, list[str]]:
    columns = ["Timestamp", *map(str.upper, SIGNALS), "Normal/Attack"]
    valid_line = (
        " 10/03/2024 2:30:00 AM,"
        + "".join(f"{n}.5," for n in range(len(SIGNALS)))
        + "Normal"
    )
    lines = _make_line_variants(
        valid_line,
        *(("Normal", text) for text in ("Attack", "A ttack", "attack", "")),
        *((",7.5,", text) for text in (",,", ",#ERR,", ",1x2,")),
        *(
            ("2:30:00 AM", text)
            for text in ("12:00:01 AM ", "12:00:01 PM", "25:00:00 PM")
        ),
        (" 10/03/2024 2:30:00 AM", ""),
    )
    return {
        "site_1/normal.csv": [",,,", "", " " + " , ".join(columns) + "\r", *lines],
        "site_1/attack.csv": ["", ",".join(columns), valid_line],
        "site_2/normal.csv": [
            ",,,",
            ",".join([columns[0], *columns[-2:0:-1], columns[-1]]),
            valid_line,
            valid_line,
        ],
    }


def capture_files() -> dict[str, list[str]]:
    header = ",".join(FLOW_FIELDS)
    valid_line = (
        "2024/03/10 02:30:00.000123,0.5,tcp,10.0.0.1,0x0303,   ->,192.0.2.1,25,S_,0,,3,"
    )
    valid_line += "17179869184,150,flow=From-Botnet-Mail"
    lines = _make_line_variants(
        valid_line,
        *(
            ("flow=From-Botnet-Mail", text)
            for text in ("flow=From-Normal", "flow=To-Botnet", "")
        ),
        *((",150,", text) for text in (",,", ",?,", ",NA,")),
        ("tcp", "NA"),
    )
    return {
        "1/capture_0.binetflow": [header, *lines],
        "1/capture_0.binetflow.bak": [header, valid_line],
        "1/notes.txt": ["made up", "for the test"],
        "12/capture_0.binetflow": [header, valid_line],
    }


def file_lines(files: dict[str, list[str]]) -> list[dict]:
    pairs = [(path, line) for path, lines in files.items() for line in lines]
    return [
        dict(line_id=9 * n, file_path=path, line=line)
        for n, (path, line) in enumerate(pairs)
    ]


def all_tables() -> dict[str, list[dict]]:
    return {
        "card_transactions": transactions(),
        "sensor_readings": readings(),
        "netflows": flows(),
        "honeypot_sessions": sessions(),
        "source_ip_lines": address_lines(),
        "transaction_csv_lines": file_lines(payment_files()),
        "sensor_csv_lines": file_lines(recording_files()),
        "netflow_csv_lines": file_lines(capture_files()),
    }
