"""Declared schemas of the raw tables.

Every read passes one of these schemas, so ids such as ``'010'`` or
``'000123'`` are never inferred as numbers and a missing column fails at plan
time instead of producing NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

S, D, F, I, L, T = StringType(), DateType(), DoubleType(), IntegerType(), LongType(), TimestampType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALES_QUANTITIES = ["sls_qt_so", "sls_qt_ret", "sls_qt_foc", "sls_qt_dir", "sls_qt_pro", "sls_qt_ic", "msqtbuo"]
INVOICE_QUANTITIES = ["is_qt_so", "is_qt_ret", "is_qt_foc", "is_qt_exc", "is_qt_dir", "is_qt_pro", "is_qt_ic", "msqtbuo"]
STOCK_QUANTITIES = ["end_q", "consignment_q", "receipt_q", "issued_q", "unres_q", "sub_contr_q",
                    "qual_insp_q", "transit_q", "gr_blocked_q", "blocked_q"]
UNIT_FACTORS = ["bu2_pal", "bu2_ccg", "bu2_lay", "bu2_cs", "bu2_pac", "bu2_l", "bu2_kg", "bu2_ds", "bu2_cnt", "bu2_ea"]

SCHEMAS: dict[str, StructType] = {
    "daily_sales": _schema(
        ("material", S), ("customer", S), ("plant", S), ("salesorg", S), ("calday", D),
        *[(q, F) for q in SALES_QUANTITIES],
        ("src_file", S), ("load_id", L), ("loaded_at", T)),
    "invoice_sales": _schema(
        ("material", S), ("customer", S), ("plant", S), ("salesorg", S), ("period", S),
        *[(q, S) for q in INVOICE_QUANTITIES], ("load_id", L)),
    "demand_snapshots": _schema(
        ("material", S), ("salesorg", S), ("plant", S), ("cust_hie01", S), ("cust_hie02", S),
        ("cust_hie03", S), ("calmonth", S), ("versmon", S), ("vtype", S), ("ftype", S),
        ("base_uom", S), ("upd_date", D), ("demnd_qty", F), ("bseln_qty", F), ("promo_qty", F),
        ("recordmode", S), ("logsys", S)),
    "stock_levels": _schema(
        ("material", S), ("plant", S), ("calday", D), *[(q, F) for q in STOCK_QUANTITIES]),
    "materials": _schema(
        ("material", S), ("prdh1", S), ("prdh2", S), ("prdh3", S), ("prdh4", S),
        ("prdh1_tmd", S), ("prdh2_tmd", S), ("prdh3_tmd", S), ("prdh4_tmd", S), ("txtmd", S),
        ("base_uom", S), ("matl_type", S), ("matl_group", S), ("lvorm", S),
        *[(f, F) for f in UNIT_FACTORS]),
    "material_sales": _schema(
        ("mat_sales", S), ("material", S), ("salesorg", S), ("zdmnd_pln", S), ("mtpos", S),
        ("vmsta", S), ("prat1", S), ("prat7", S), ("lowerdate", D), ("enddate", D), ("su2_bu", F)),
    "material_plants": _schema(
        ("mat_plant", S), ("material", S), ("plant", S), ("mmsta", S), ("sobsl", S),
        ("plddeltme", S), ("stgy_grp", S), ("rwpro", S), ("shzet", S), ("shpro", S)),
    "bom_links": _schema(
        ("material", S), ("idnrk", S), ("datefrom", D), ("dateto", D), ("quantity", F)),
    "customer_master": _schema(
        ("soldto", S), ("salesorg", S), ("cust_hie01", S), ("cust_hie02", S), ("cust_hie03", S),
        ("cust_hie04", S), ("distr_chan", S), ("name1", S)),
    "plants": _schema(("plant", S), ("salesorg", S), ("plant_name", S), ("country", S)),
    "transform_rules": _schema(
        ("ohdest", S), ("posit", I), ("datatype", S), ("fldnm_in", S), ("fieldtp", S),
        ("trnsfrm", S), ("fldnm_out", S), ("where_clause", S)),
    "field_catalog": _schema(
        ("tabname", S), ("fieldnm", S), ("posit", I), ("infoarea", S), ("keyflag", S),
        ("datatype", S), ("leng", I), ("relevant", S)),
    "field_texts": _schema(("tabname", S), ("fieldnm", S), ("langu", S), ("txtsh", S), ("txtlg", S)),
}

# Rule-table type names and the Spark types they map to.
FIELD_TYPES = {"VARCHAR": "string", "FLOAT": "double", "DATE": "date", "INTEGER": "int"}

__all__ = ["SCHEMAS", "FIELD_TYPES", "SALES_QUANTITIES", "INVOICE_QUANTITIES", "STOCK_QUANTITIES",
           "UNIT_FACTORS"]
