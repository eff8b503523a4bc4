"""Cell identifiers cut from the fixed-width cell text of each feed.

Each feed encodes the cell at its own offsets.  The radio type picks the
layout: 4G cells (``129``, ``130``) carry an eNodeB and sector, ``128`` and
``131`` carry a global cell id, and every other value a lac and ci.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telcoflow.functions.text import _col, strip_leading_zeros, strip_one_zero, substr

# Radio types of 4G cells and of cells given by their global cell id.
RADIO_4G = ["129", "130"]
RADIO_CGI = ["128", "131"]


def usage_cell_keys(cell: Column | str, radio: Column | str) -> tuple[Column, Column]:
    """Display cell id and lookup key of the usage feed.

    The first part loses all leading zeros, the second keeps them.  NULL text
    gives NULL; blank text gives the lone separator.
    """
    c = _col(cell)
    r = F.trim(_col(radio))
    n = F.length(c)
    is_4g = r.isin(RADIO_4G)
    head = F.when(is_4g, strip_leading_zeros(substr(c, 11, 7))).otherwise(strip_leading_zeros(substr(c, 6, 5)))
    display_tail = F.when(is_4g, substr(c, 18, n - 19)).otherwise(substr(c, 11, n - 12))
    key_tail = F.when(is_4g, substr(c, 18, 3)).otherwise(substr(c, 11, 5))
    return F.concat(head, F.lit("_"), display_tail), F.concat(head, F.lit("|"), key_tail)


def recharge_cell_key(cell: Column | str, radio: Column | str) -> Column:
    """Lookup key of the recharge feed from trimmed cell text; global cell ids pass through."""
    c = F.trim(_col(cell))
    r = F.trim(_col(radio))
    return (
        F.when(r.isin(RADIO_4G), F.concat(strip_leading_zeros(substr(c, 11, 7)), F.lit("|"), substr(c, 18, 3)))
        .when(r.isin(RADIO_CGI), c)
        .otherwise(F.concat(strip_leading_zeros(substr(c, 6, 5)), F.lit("|"), substr(c, 11, 5)))
    )


def payment_cell_keys(cell: Column | str, radio: Column | str) -> tuple[Column, Column]:
    """Display cell id and lookup key of the payment feed.

    Payment cell text starts one character earlier than usage text, runs its
    second part to the end, and loses at most one leading zero per part.
    """
    c = _col(cell)
    r = F.trim(_col(radio))
    display = (
        F.when(r.isin(RADIO_4G), F.concat(strip_one_zero(substr(c, 10, 7)), F.lit("_"), strip_one_zero(substr(c, 17))))
        .when(r.isin(RADIO_CGI), c)
        .otherwise(F.concat(strip_one_zero(substr(c, 5, 5)), F.lit("_"), strip_one_zero(substr(c, 10))))
    )
    key = F.when(r.isin(RADIO_CGI), c).otherwise(F.translate(display, "_", "|"))
    return display, key
