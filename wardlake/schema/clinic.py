"""Specs for the fourteen clinic tables, in dependency order (parents first), and their change feeds."""

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from wardlake.schema.checks import (
    Bounds,
    OneOf,
    AmountWithinTotal,
    ValidPeriod,
    Prefix,
    ValidBloodPressure,
    ValidTimeSlot,
)
from wardlake.schema.spec import NOW, Field, ForeignKey, OnDelete, TableSpec

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
FLAG = BooleanType()
QUANTITY = IntegerType()
READING = ShortType()

# Allowed values for each coded column.
PROVIDER_ROLES = ("CARDIOLOGIST", "NURSE", "TECH", "ADMIN")
SEXES = ("M", "F", "O")
PLAN_TYPES = ("PUBLIC", "PRIVATE", "SELF_PAY")
VISIT_TYPES = ("OUTPATIENT", "EMERGENCY", "TELEHEALTH")
VISIT_STATUSES = ("BOOKED", "CANCELLED", "NO_SHOW", "IN_PROGRESS", "COMPLETED")
DIAGNOSIS_ROLES = ("PRIMARY", "SECONDARY", "RULE_OUT")
PROCEDURE_CATEGORIES = ("CONSULT", "ECG", "ECHO", "STRESS_TEST", "HOLTER", "OTHER")
INVOICE_STATUSES = ("OPEN", "PARTIALLY_PAID", "PAID", "VOID")
PAYMENT_METHODS = ("CASH", "CARD", "BANK_TRANSFER", "ONLINE")
PAYER_TYPES = ("PATIENT", "INSURER")
LINE_TYPES = ("PROCEDURE", "OTHER")

_NAME_FIELDS = (Field("first_name", TEXT, 80), Field("last_name", TEXT, 80))
_PHONE = Field("phone", TEXT, 30, required=False)
_EMAIL = Field("email", TEXT, 120, required=False)
_VALIDITY_FIELDS = (Field("start_date", DATE), Field("end_date", DATE, required=False))
_PLAN_FIELDS = (
    Field("payer_name", TEXT, 120),
    Field("plan_name", TEXT, 120),
    Field("plan_type", TEXT, 30),
)
_RECORDED_AT = Field("recorded_at", TIMESTAMP, default=NOW)
_VISIT_FOREIGN_KEY = ForeignKey("visit_id", "clinical_visit", OnDelete.CASCADE)

PLAN_TEXTS = tuple(field.name for field in _PLAN_FIELDS)

_SPECS = (
    TableSpec(
        "department",
        (
            Field("department_id", ID),
            Field("dept_code", TEXT, 10),
            Field("name", TEXT, 120),
            _PHONE,
        ),
        own_id="department_id",
        unique=(("dept_code",), ("name",)),
        checks=(Prefix("ck_dept_code", "dept_code", "BHC-"),),
    ),
    TableSpec(
        "provider",
        (
            Field("provider_id", ID),
            Field("npi", TEXT, 20),
            *_NAME_FIELDS,
            Field("role", TEXT, 30),
            _PHONE,
            _EMAIL,
            Field("active", FLAG, default="TRUE"),
        ),
        own_id="provider_id",
        unique=(("npi",),),
        checks=(OneOf("ck_provider_role", "role", PROVIDER_ROLES),),
    ),
    TableSpec(
        "patient",
        (
            Field("patient_id", ID),
            Field("mrn", TEXT, 30),
            *_NAME_FIELDS,
            Field("date_of_birth", DATE),
            Field("sex", TEXT, 1),
            _PHONE,
            _EMAIL,
            Field("created_at", TIMESTAMP, default=NOW),
        ),
        own_id="patient_id",
        unique=(("mrn",),),
        checks=(OneOf("ck_patient_sex", "sex", SEXES),),
    ),
    TableSpec(
        "insurance_plan",
        (Field("plan_id", ID), *_PLAN_FIELDS),
        own_id="plan_id",
        unique=(("payer_name", "plan_name"),),
        checks=(OneOf("ck_plan_type", "plan_type", PLAN_TYPES),),
    ),
    TableSpec(
        "diagnosis",
        (
            Field("diagnosis_id", ID),
            Field("icd10_code", TEXT, 10),
            Field("name", TEXT, 200),
        ),
        own_id="diagnosis_id",
        unique=(("icd10_code",),),
    ),
    TableSpec(
        "procedure_master",
        (
            Field("procedure_id", ID),
            Field("proc_code", TEXT, 12),
            Field("name", TEXT, 200),
            Field("category", TEXT, 30),
            Field("base_price", MONEY, default="0.00"),
        ),
        own_id="procedure_id",
        unique=(("proc_code",),),
        checks=(
            OneOf("ck_proc_category", "category", PROCEDURE_CATEGORIES),
            Bounds("ck_proc_base_price", "base_price", low=0),
        ),
    ),
    TableSpec(
        "staff_assignment",
        (Field("provider_id", ID), Field("department_id", ID), *_VALIDITY_FIELDS),
        natural_key=("provider_id", "department_id", "start_date"),
        foreign_keys=(
            ForeignKey("provider_id", "provider"),
            ForeignKey("department_id", "department"),
        ),
        checks=(ValidPeriod("ck_staff_assignment_dates", "start_date", "end_date"),),
    ),
    TableSpec(
        "insurance_coverage",
        (
            Field("patient_id", ID),
            Field("plan_id", ID),
            *_PLAN_FIELDS,
            Field("member_id", TEXT, 60),
            *_VALIDITY_FIELDS,
            Field("is_primary", FLAG, default="FALSE"),
        ),
        natural_key=("patient_id", "plan_id", "member_id", "start_date"),
        foreign_keys=(
            ForeignKey("patient_id", "patient", OnDelete.CASCADE),
            ForeignKey("plan_id", "insurance_plan"),
        ),
        checks=(
            ValidPeriod("ck_coverage_dates", "start_date", "end_date"),
            OneOf("ck_plan_type", "plan_type", PLAN_TYPES),
        ),
    ),
    TableSpec(
        "clinical_visit",
        (
            Field("visit_id", ID),
            Field("patient_id", ID),
            Field("provider_id", ID),
            Field("department_id", ID),
            Field("scheduled_start", TIMESTAMP, required=False),
            Field("scheduled_end", TIMESTAMP, required=False),
            Field("visit_start", TIMESTAMP),
            Field("visit_end", TIMESTAMP, required=False),
            Field("visit_type", TEXT, 30),
            Field("visit_status", TEXT, 20, default="COMPLETED"),
            Field("chief_complaint", TEXT, 200, required=False),
            Field("notes", TEXT, required=False),
        ),
        own_id="visit_id",
        foreign_keys=(
            ForeignKey("patient_id", "patient"),
            ForeignKey("provider_id", "provider"),
            ForeignKey("department_id", "department"),
        ),
        checks=(
            OneOf("ck_visit_type", "visit_type", VISIT_TYPES),
            OneOf("ck_visit_status", "visit_status", VISIT_STATUSES),
            ValidPeriod("ck_visit_time", "visit_start", "visit_end"),
            ValidTimeSlot("ck_scheduled_time", "scheduled_start", "scheduled_end"),
        ),
    ),
    TableSpec(
        "visit_vitals",
        (
            Field("visit_id", ID),
            Field("systolic_bp", READING, required=False),
            Field("diastolic_bp", READING, required=False),
            Field("heart_rate_bpm", READING, required=False),
            _RECORDED_AT,
        ),
        natural_key=("visit_id",),
        foreign_keys=(_VISIT_FOREIGN_KEY,),
        checks=(
            ValidBloodPressure("ck_bp", "systolic_bp", "diastolic_bp"),
            Bounds("ck_hr", "heart_rate_bpm", low=20, high=250),
        ),
    ),
    TableSpec(
        "visit_diagnosis",
        (
            Field("visit_id", ID),
            Field("diagnosis_id", ID),
            Field("diagnosis_role", TEXT, 20, default="SECONDARY"),
            _RECORDED_AT,
        ),
        natural_key=("visit_id", "diagnosis_id"),
        foreign_keys=(_VISIT_FOREIGN_KEY, ForeignKey("diagnosis_id", "diagnosis")),
        checks=(OneOf("ck_diagnosis_role", "diagnosis_role", DIAGNOSIS_ROLES),),
    ),
    TableSpec(
        "visit_procedure",
        (
            Field("visit_id", ID),
            Field("procedure_id", ID),
            Field("performed_at", TIMESTAMP, default=NOW),
            Field("quantity", QUANTITY, default="1"),
            Field("unit_price", MONEY, default="0.00"),
        ),
        natural_key=("visit_id", "procedure_id", "performed_at"),
        foreign_keys=(
            _VISIT_FOREIGN_KEY,
            ForeignKey("procedure_id", "procedure_master"),
        ),
        checks=(
            Bounds("ck_visit_proc_qty", "quantity", low=1),
            Bounds("ck_visit_proc_price", "unit_price", low=0),
        ),
    ),
    TableSpec(
        "invoice",
        (
            Field("invoice_id", ID),
            Field("visit_id", ID),
            Field("issued_at", TIMESTAMP, default=NOW),
            Field("invoice_status", TEXT, 20, default="OPEN"),
            Field("total_amount", MONEY, default="0.00"),
            Field("paid_amount", MONEY, default="0.00"),
            Field("paid_at", TIMESTAMP, required=False),
            Field("payment_method", TEXT, 20, required=False),
            Field("payer_type", TEXT, 20, required=False),
        ),
        own_id="invoice_id",
        unique=(("visit_id",),),
        foreign_keys=(ForeignKey("visit_id", "clinical_visit"),),
        checks=(
            OneOf("ck_invoice_status", "invoice_status", INVOICE_STATUSES),
            Bounds("ck_invoice_total", "total_amount", low=0),
            AmountWithinTotal(
                "ck_invoice_paid", part="paid_amount", whole="total_amount"
            ),
            OneOf("ck_payment_method", "payment_method", PAYMENT_METHODS),
            OneOf("ck_payer_type", "payer_type", PAYER_TYPES),
        ),
    ),
    TableSpec(
        "invoice_line",
        (
            Field("invoice_line_id", ID),
            Field("invoice_id", ID),
            Field("line_type", TEXT, 20, default="PROCEDURE"),
            Field("description", TEXT, 200),
            Field("quantity", QUANTITY, default="1"),
            Field("unit_price", MONEY),
            Field("procedure_id", ID, required=False),
        ),
        own_id="invoice_line_id",
        foreign_keys=(
            ForeignKey("invoice_id", "invoice", OnDelete.CASCADE),
            ForeignKey("procedure_id", "procedure_master", OnDelete.SET_NULL),
        ),
        checks=(
            OneOf("ck_line_type", "line_type", LINE_TYPES),
            Bounds("ck_line_qty", "quantity", low=1),
            Bounds("ck_line_price", "unit_price", low=0),
        ),
    ),
)

TABLES = {spec.name: spec for spec in _SPECS}

# In the normalized schema, a coverage only references its plan; plan attributes are validated on insurance_plan.
_COVERAGE = TABLES["insurance_coverage"]
NORMAL_TABLES = TABLES | {
    _COVERAGE.name: replace(
        _COVERAGE,
        fields=tuple(field for field in _COVERAGE.fields if field not in _PLAN_FIELDS),
        checks=tuple(
            check
            for check in _COVERAGE.checks
            if check not in TABLES["insurance_plan"].checks
        ),
    )
}

# Tables nested as an array column in their parent table: table -> (parent, array column).
NESTED = {
    "staff_assignment": ("provider", "assignments"),
    "insurance_coverage": ("patient", "coverages"),
}

# Raw data has no plan table; plan attributes are denormalized onto each coverage.
RAW_TABLES = tuple(name for name in TABLES if name != "insurance_plan")

# Tables that are stored in their own files and can be targeted by change requests.
STORED_TABLES = tuple(name for name in RAW_TABLES if name not in NESTED)

CHANGE_REQUEST = TableSpec(
    "change_request",
    (
        Field("request_id", ID),
        Field("batch_id", ID),
        Field("submitted_at", TIMESTAMP),
        Field("change_type", TEXT),
        Field("target_table", TEXT),
        Field("department_id", ID, required=False),
        Field("provider_id", ID, required=False),
        Field("patient_id", ID, required=False),
        Field("visit_id", ID, required=False),
        Field("diagnosis_id", ID, required=False),
        Field("procedure_id", ID, required=False),
        Field("invoice_id", ID, required=False),
        Field("new_id", ID, required=False),
        Field("payload", TEXT, required=False),
    ),
    natural_key=("request_id",),
)

# Follow-up requests can target a row in any normalized table by its full primary key.
FOLLOWUP_REQUEST = TableSpec(
    "followup_request",
    (
        *CHANGE_REQUEST.fields,
        Field("plan_id", ID, required=False),
        Field("invoice_line_id", ID, required=False),
        Field("member_id", TEXT, required=False),
        Field("start_date", DATE, required=False),
        Field("performed_at", TIMESTAMP, required=False),
    ),
    natural_key=("request_id",),
)

FEEDS = {spec.name: spec for spec in (CHANGE_REQUEST, FOLLOWUP_REQUEST)}

# Claim lines submitted to payers. No validation rules are declared for this table.
CLAIM_LINE = TableSpec(
    "claim_line",
    (
        Field("claim_line_id", ID),
        Field("visit_id", ID, required=False),
        Field("procedure_id", ID, required=False),
        Field("quantity", QUANTITY, required=False),
        Field("unit_price", MONEY, required=False),
    ),
    own_id="claim_line_id",
)

# Auxiliary tables stored alongside the database but not part of it. They are never loaded, audited or modified.
SIDE_TABLES = FEEDS | {CLAIM_LINE.name: CLAIM_LINE}


def referrers(parent: str) -> list[tuple[str, ForeignKey]]:
    """Return a (child table, foreign key) pair for each foreign key that references ``parent``."""
    return [
        (spec.name, fk)
        for spec in _SPECS
        for fk in spec.foreign_keys
        if fk.parent == parent
    ]
