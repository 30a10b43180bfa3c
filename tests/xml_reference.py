"""A plain-Python reading of the report rules, used only to check the Spark parser.

It follows the stated rules directly with ElementTree, one file at a time, and
stops reading at the end of DocBody.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

NUMBER = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _text(el):
    if el is None:
        return None
    t = el.text or ""
    return t if t != "" else None


def _children(el, tag):
    return [] if el is None else [c for c in el if c.tag == tag]


def _num(t):
    if t is None:
        return None
    m = NUMBER.match(t)
    return int(m.group(1)) if m else "bad"


def _day(t):
    if t is None:
        return None
    if not DAY.match(t):
        return "bad"
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return "bad"


def parse(body: str):
    """(status, doc) for one body; doc is the DocBody element or None."""
    parser = ET.XMLPullParser(["end"])
    doc = None
    try:
        parser.feed(body)
        for _, el in parser.read_events():
            if el.tag.split("}")[-1] == "DocBody":
                doc = el
                break
    except ET.ParseError:
        pass
    if doc is None:
        return "malformed", None
    for el in doc.iter():
        el.tag = el.tag.split("}")[-1]
    days = _children(doc, "DailyData")
    for d in days:
        if _day(_text(_children(d, "Day")[0] if _children(d, "Day") else None)) == "bad":
            return "bad_day", doc
    for d in days:
        for h in _children(d, "HourlyData"):
            hour = _children(h, "Hour")
            if _num(_text(hour[0]) if hour else None) == "bad":
                return "bad_integer", doc
            for f in _children(h, "FuelTotal"):
                for ev in _children(f, "EnergyValue"):
                    for leaf in _children(ev, "Output") + _children(ev, "OutputQuality"):
                        if _num(_text(leaf)) == "bad":
                            return "bad_integer", doc
    return None, doc


def _first(el, tag):
    found = _children(el, tag)
    return found[0] if found else None


def records(doc):
    """The flat rows (day, hour, fuel, output, quality) of a parsing DocBody."""
    out = []
    for d in _children(doc, "DailyData"):
        day = _day(_text(_first(d, "Day")))
        for h in _children(d, "HourlyData"):
            hour = _num(_text(_first(h, "Hour")))
            for f in _children(h, "FuelTotal"):
                ev = _first(f, "EnergyValue")
                out.append((day, hour, _text(_first(f, "Fuel")),
                            _num(_text(_first(ev, "Output"))),
                            _num(_text(_first(ev, "OutputQuality")))))
    return out


def first_hour(doc):
    """(day, hour, [(position, fuel, output, quality)]) of the first hour, raw text."""
    d = _first(doc, "DailyData")
    h = _first(d, "HourlyData") if d is not None else None
    if h is None:
        return None
    fuels = []
    for i, f in enumerate(_children(h, "FuelTotal"), start=1):
        ev = _first(f, "EnergyValue")
        fuels.append((i, _text(_first(f, "Fuel")), _text(_first(ev, "Output")),
                      _text(_first(ev, "OutputQuality"))))
    return _text(_first(d, "Day")), _text(_first(h, "Hour")), fuels
