"""Row builders for the standard tables. All content is synthetic test data."""

from datetime import date, datetime, timedelta

from hindscore.operators.vendor_csv import EXPECTED_COLUMNS
from tests.support import utc

VENDOR_HEADER = ",".join(EXPECTED_COLUMNS)


def _to_timestamp(value: str | datetime) -> datetime:
    return utc(value) if isinstance(value, str) else value


def zone(line_no, name, region=None, icao=None, lat="40", lon="-75"):
    fields = {
        "c_region": str(region or line_no),
        "icao": icao or f"K{name}",
        "lat": str(lat),
        "lon": str(lon),
    }
    return {"line_no": line_no, "zone": name, **fields}


def forecast(location, snapshot, valid, temp_f, **overrides):
    snapshot = _to_timestamp(snapshot)
    valid = _to_timestamp(valid)
    return {
        "location_name": location,
        "snapshot_ts_utc": snapshot,
        "valid_ts_utc": valid,
        "valid_ts_local": valid.replace(tzinfo=None) - timedelta(hours=5),
        "hour_offset": round((valid - snapshot) / timedelta(hours=1)),
        "temp_f": temp_f,
        **overrides,
    }


def observed(zone_name, valid, tmpf, readings=1):
    return {
        "zone": zone_name,
        "valid_ts_utc": _to_timestamp(valid),
        "tmpf_observed": tmpf,
        "c_region": 1,
        "icao": f"K{zone_name}",
        "n_obs_in_window": readings,
        "source": "station_archive",
    }


def reading(icao, valid, tmpf):
    return {"icao": icao, "valid": valid, "tmpf": tmpf, "arrived_ts": utc("2024-12-01")}


def station_file(
    fetch_id,
    icao,
    day,
    *lines,
    status=200,
    header="station,valid,tmpf",
    fetched="2024-12-01",
):
    return {
        "fetch_id": fetch_id,
        "icao": icao,
        "obs_date": date.fromisoformat(day),
        "fetched_ts": utc(fetched),
        "http_status": status,
        "body": None if header is None else "\n".join([header, *lines, ""]),
    }


def vendor_line(file_name, day, hour, temperature, region=1, code=4, feed=1):
    fields = {
        "d_temp": day,
        "h_temp": hour,
        "q_temp": temperature,
        "c_region": region,
        "c_weather_source": code,
    }
    string_fields = {
        name: None if value is None else str(value) for name, value in fields.items()
    }
    return {"feed_id": feed, "file_name": file_name, **string_fields}


def vendor_csv(*records):
    """Build a vendor CSV export from (date, hour, temperature, region, source code) tuples."""
    rows = [
        f"{day},{hour},{temperature},0,,LOAD,{region},{code}"
        for day, hour, temperature, region, code in records
    ]
    return "\r\n".join([VENDOR_HEADER, *rows, ""]).encode()


def sighting(sighting_id, seen_at, content, modified_at="2024-11-06 13:00", feed=1):
    return {
        "sighting_id": sighting_id,
        "feed_id": feed,
        "path": "/share/export.csv",
        "seen_ts": utc(seen_at),
        "modified_ts": utc(modified_at),
        "length": len(content),
        "content": content,
    }


def delivery(delivery_id, received_at, content, feed=1, **overrides):
    return {
        "delivery_id": delivery_id,
        "feed_id": feed,
        "kind": "MailItem",
        "subject": "Hourly_Temp_Export",
        "sender": "Ops_Robot@mail.example",
        "received_ts": datetime.fromisoformat(received_at),
        "attachments": [{"file_name": "export.CSV", "content": content}],
        **overrides,
    }


def score(day, zone_name, source, n, mae, bucket="24-48h"):
    metrics = {
        "n": n,
        "mae": mae,
        "bias": -mae / 2,
        "rmse": mae * 1.25,
        "max_abs_error": mae * 2,
    }
    return {
        "asos_date": date.fromisoformat(str(day)),
        "zone": zone_name,
        "source": source,
        "bucket": bucket,
        **metrics,
    }


def layout(key, *times):
    start_elements = "".join(
        f"<start-valid-time>{time}</start-valid-time>" for time in times
    )
    return f"<time-layout><layout-key>{key}</layout-key>{start_elements}</time-layout>"


def series(*values, tag="temperature", kind="hourly", key="k", units=None):
    value_elements = "".join(
        '<value xsi:nil="true"/>' if value is None else f"<value>{value}</value>"
        for value in values
    )
    attribute_values = {"type": kind, "time-layout": key, "units": units}
    attributes = "".join(
        f' {name}="{text}"'
        for name, text in attribute_values.items()
        if text is not None
    )
    return f"<{tag}{attributes}>{value_elements}</{tag}>"


def dwml(layouts, *blocks):
    parameters = "".join(f"<parameters>{block}</parameters>" for block in blocks)
    return f'<?xml version="1.0"?>\n<dwml xmlns:xsi="urn:example"><data>{layouts}{parameters}</data></dwml>\n'


def document(location, snapshot, xml, status=200):
    return {
        "location_name": location,
        "snapshot_ts_utc": _to_timestamp(snapshot),
        "http_status": status,
        "xml": xml,
    }
