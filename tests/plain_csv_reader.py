"""A plain-Python reading of delivered CSV lines, used to cross-check the Spark parser.

It walks each line character by character, which is easy to trust and slow; it only
runs over the small test tables.
"""

import datetime
import re

FIELDS = ["FL_DATE", "OP_CARRIER_AIRLINE_ID", "OP_CARRIER_FL_NUM", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID",
          "DEST_CITY_NAME", "DEP_DELAY", "ARR_DELAY", "CANCELLED"]


def tokenize(text):
    """Fields of one CSV line, or None when a quote is unclosed or stray."""
    fields, i, n = [], 0, len(text)
    while True:
        j = i
        while j < n and text[j] == " ":
            j += 1
        if j < n and text[j] == '"':
            k, buf = j + 1, []
            while True:
                if k >= n:
                    return None
                if text[k] == '"':
                    if k + 1 < n and text[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    break
                buf.append(text[k])
                k += 1
            k += 1
            while k < n and text[k] == " ":
                k += 1
            raw = text[i:k]
            if k < n and text[k] != ",":
                return None
        else:
            k = j
            while k < n and text[k] not in ',"':
                k += 1
            if k < n and text[k] == '"':
                return None
            raw = text[i:k]
        fields.append(raw)
        if k >= n:
            break
        i = k + 1
    if re.search(r", *$", text):
        fields = fields[:-1]
    return fields


def value(raw):
    t = raw.strip(" ")
    if len(t) >= 2 and t.startswith('"') and t.endswith('"'):
        t = t[1:-1].replace('""', '"')
    return t or None


def _int(v, bits):
    if v is None:
        return None
    if not re.fullmatch(r"[+-]?\d+", v.strip()):
        return "bad"
    x = int(v)
    return x if -(2 ** (bits - 1)) <= x < 2 ** (bits - 1) else "bad"


def _float(v):
    if v is None:
        return None
    try:
        return float(v)
    except ValueError:
        return "bad"


def parse(rows):
    """rows: (file_name, line_no, line) of .csv files -> (valid, quarantined) lists."""
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, {})[n] = line
    valid, bad = [], []
    for f, lines in by_file.items():
        if 1 not in lines:
            continue
        head_text = lines[1].removesuffix("\r")
        header = [value(t) for t in tokenize(head_text)]
        for n, line in lines.items():
            if n == 1:
                continue
            text = line.removesuffix("\r")
            if text.strip() == "" or text == head_text:
                continue
            toks = tokenize(text)
            if toks is None:
                bad.append((f, n, line, "unclosed_quote"))
                continue
            if len(toks) != len(header):
                bad.append((f, n, line, "field_count"))
                continue
            vals = {h: value(t) for h, t in zip(header, toks)}
            get = lambda k: vals.get(k)
            d = get("FL_DATE")
            day = None
            if d is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2}", d):
                try:
                    day = datetime.datetime.strptime(d, "%Y-%m-%d")
                except ValueError:
                    day = None
            if day is None:
                bad.append((f, n, line, "bad_date"))
                continue
            nums = [_int(get("OP_CARRIER_AIRLINE_ID"), 64), _int(get("OP_CARRIER_FL_NUM"), 32),
                    _int(get("ORIGIN_AIRPORT_ID"), 64), _int(get("DEST_AIRPORT_ID"), 64),
                    _float(get("DEP_DELAY")), _float(get("ARR_DELAY")), _float(get("CANCELLED"))]
            if any(x == "bad" for x in nums):
                bad.append((f, n, line, "bad_number"))
                continue
            valid.append((day, nums[0], nums[1], nums[2], nums[3], get("DEST_CITY_NAME"), nums[4], nums[5], nums[6], f, n))
    return valid, bad


ENRICHED = ["FL_DATE", "OP_CARRIER_AIRLINE_ID", "AirlineDesc", "OP_CARRIER_FL_NUM", "ORIGIN_AIRPORT_ID",
            "OriginAirportDesc", "DEST_AIRPORT_ID", "DestAirportDesc", "DEST_CITY_NAME", "DepartureDelay",
            "ArrivalDelay", "IsCancelled"]


def parse_psv(rows):
    """rows: (file_name, line_no, line) of .psv files -> typed rows with file_name, line_no."""
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, {})[n] = line

    def fields(text):
        parts = text.removesuffix("\r").split("|")
        if text.removesuffix("\r").endswith("|"):
            parts = parts[:-1]
        return [p.strip(" \t") or None for p in parts]

    out = []
    for f, lines in by_file.items():
        if 1 not in lines:
            continue
        header = [(h or "").replace('"', "").strip() for h in fields(lines[1])]
        for n, line in lines.items():
            if n == 1:
                continue
            vals = fields(line)
            get = {h: (vals[i] if i < len(vals) else None) for i, h in enumerate(header)}.get
            ts = get("FL_DATE")
            try:
                ts = datetime.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S") if ts and re.fullmatch(
                    r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts) else None
            except ValueError:
                ts = None
            flag = (get("IsCancelled") or "").lower()
            ints = {k: _int(get(k), b) for k, b in [("OP_CARRIER_AIRLINE_ID", 64), ("OP_CARRIER_FL_NUM", 32),
                                                   ("ORIGIN_AIRPORT_ID", 64), ("DEST_AIRPORT_ID", 64),
                                                   ("DepartureDelay", 32), ("ArrivalDelay", 32)]}
            ints = {k: (None if v == "bad" else v) for k, v in ints.items()}
            out.append((ts, ints["OP_CARRIER_AIRLINE_ID"], get("AirlineDesc"), ints["OP_CARRIER_FL_NUM"],
                        ints["ORIGIN_AIRPORT_ID"], get("OriginAirportDesc"), ints["DEST_AIRPORT_ID"],
                        get("DestAirportDesc"), get("DEST_CITY_NAME"), ints["DepartureDelay"], ints["ArrivalDelay"],
                        True if flag == "true" else False if flag == "false" else None, f, n))
    return out
