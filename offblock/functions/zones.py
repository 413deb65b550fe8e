"""Validation of time zone suffixes in timestamps."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_contains, lit, split

# Time zone abbreviations in common use.
_ABBREVIATIONS = """
    acdt acsst acst act acwst adt aedt aesst aest aft akdt akst almst almt amst amt anast anat arst
    art ast awsst awst azost azot azst azt bdst bdt bnt bort bot bra brst brt bst btt cadt cast cct
    cdt cest cet cetdst chadt chast chut ckt clst clt cot cst cxt davt ddut easst east eat edt eest
    eet eetdst egst egt est fet fjst fjt fkst fkt fnst fnt galt gamt gest get gft gilt gmt gyt hkt
    hst ict idt iot irkst irkt irt ist jayt jst kdt kgst kgt kost krast krat kst lhdt lhst ligt lint
    lkt magst magt mart mawt mdt mest mesz met metdst mez mht mmt mpt msd msk mst must mut mvt myt
    ndt nft novst novt npt nst nut nzdt nzst nzt omsst omst pdt pet petst pett pgt pht pkst pkt pmdt
    pmst pont pst pwt pyst pyt ret sadt sast sct sgt taht tft tjt tkt tmt tot trut tvt uct ulast
    ulat ut utc uyst uyt uzst uzt vet vlast vlat volt vut wadt wakt wast wat wdt west wet wetdst wft
    wgst wgt xjt yakst yakt yapt yekst yekt z zulu
""".split()

_ABBREVIATION = f"(?:{'|'.join(_ABBREVIATIONS)})"
_HOURS_AND_MINUTES = r"(?:0?\d|1[0-5])(?::?[0-5]\d){0,2}"


def is_zone(text: Column) -> Column:
    """Return whether lowercase ``text`` is a valid time zone.

    Examples: ``+05:30``, ``msk``, ``gmt+2``, ``europe/oslo``.
    """
    offset_pattern = f"[+-]{_HOURS_AND_MINUTES}"
    posix_pattern = f"{_ABBREVIATION}(?:[+-]?{_HOURS_AND_MINUTES}{_ABBREVIATION}?)?"
    zone_ids_text = (
        SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    )
    zone_ids = split(lit(zone_ids_text.strip("[]").lower()), ", ")
    return text.rlike(rf"\A(?:{offset_pattern}|{posix_pattern})\z") | array_contains(
        zone_ids, text
    )
