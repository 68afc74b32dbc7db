"""Declared schemas of the bank tables.

Nothing is inferred: every read names its types. Money is exact ``decimal(p,2)``;
``timestamp`` columns are instants (UTC), ``timestamp_ntz`` columns are wall-clock
times without a zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# One DDL string per table, in the column order the tables are stored in.
_DDL = {
    "branches": (
        "branch_id string, branch_name string, address string, phone string, "
        "vaults array<struct<vault_id: bigint, amount: decimal(12,2)>>"),
    "employees": (
        "employee_id bigint, first_name string, last_name string, job_title string, "
        "branch_id string, email string, phone string, salary decimal(10,2)"),
    "customers": (
        "customer_id bigint, first_name string, last_name string, email string, phone string, "
        "birth_date date, ssn string, credit_score smallint, address string, status string, "
        "branch_id string"),
    "accounts": (
        "account_id bigint, customer_id bigint, account_type string, balance decimal(12,2), "
        "status string"),
    "credit_cards": (
        "card_id bigint, customer_id bigint, card_type string, card_number string, "
        "expires_on date, cvv int, credit_limit decimal(10,2), outstanding decimal(10,2), "
        "status string"),
    "loan_applications": (
        "application_id bigint, customer_id bigint, applied_on date, loan_type string, "
        "amount decimal(12,2)"),
    "fixed_deposits": (
        "deposit_id bigint, customer_id bigint, amount decimal(15,2), rate decimal(5,2), "
        "matures_on date, status string, schedule array<struct<schedule_id: bigint, "
        "interest: decimal(10,2), due_on: date, status: string>>"),
    "beneficiaries": (
        "beneficiary_id bigint, account_id bigint, name string, account_number string, "
        "added_at timestamp_ntz, status string"),
    "tickets": (
        "ticket_id bigint, account_id bigint, created_at timestamp, category string, "
        "description string, status string, resolution_notes string, "
        "feedback struct<feedback_id: bigint, rating: int, comments: string, "
        "submitted_at: timestamp>"),
    "logins": (
        "login_id bigint, customer_id bigint, login_at timestamp_ntz, status string, "
        "ip_address string"),
    "cash_events": (
        "event_id bigint, channel string, branch_id string, service_type string, "
        "service_at timestamp, amount decimal(12,2)"),
    "card_payments": (
        "payment_id bigint, customer_id bigint, account_id bigint, card_id bigint, "
        "amount decimal(12,2), requested_at timestamp"),
}

BANK_TABLES: tuple[str, ...] = tuple(_DDL)

# Tables of changes and past results, kept beside the bank tables.
_DDL |= {
    "card_updates": (
        "update_id bigint, card_id bigint, outstanding decimal(10,2), credit_limit decimal(10,2), "
        "status string, changed_at timestamp"),
    "payment_audit": (
        "transaction_id bigint, customer_id bigint, account_id bigint, card_id bigint, "
        "amount decimal(6,2), paid_at timestamp"),
    "account_snapshots": (
        "snapshot_id bigint, account_id bigint, snapshot_on date, balance decimal(12,2)"),
}

# Allowed values of the enumerated columns, spelled exactly as the bank stores them.
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("customers", "status"): ("Active", "Suspended", "Closed"),
    ("accounts", "account_type"): ("Savings", "Checking", "Business", "Investment"),
    ("accounts", "status"): ("Active", "Inactive", "Closed", "Account Frozen"),
    ("credit_cards", "card_type"): ("Visa", "MasterCard", "Amex", "RuPay"),
    ("credit_cards", "status"): ("Active", "Blocked", "Expired"),
    ("loan_applications", "loan_type"): ("Personal", "Home", "Auto", "Education", "Business"),
    ("fixed_deposits", "status"): ("Active", "Closed"),
    ("fixed_deposits", "schedule.status"): ("Scheduled", "Paid"),
    ("beneficiaries", "status"): ("Active", "Inactive"),
    ("tickets", "status"): ("Open", "In Progress", "Resolved", "Closed"),
    ("logins", "status"): ("Success", "Failed"),
    ("cash_events", "channel"): ("ATM", "In-Store"),
    ("cash_events", "service_type"): ("Withdrawal", "Deposit", "Balance Inquiry", "Transfer"),
}

# Business constants of the bank's rules.
VAULT_FLOOR = "10000.00"        # a branch vault may not fall below this amount
MAX_POSTING_AMOUNT = "9999.99"  # largest amount a cash or card posting may carry
REPORTING_DATE = "2025-04-15"   # default as-of date of reports and rules


def schema_of(table: str) -> StructType:
    """The declared ``StructType`` of a bank table."""
    return StructType.fromDDL(_DDL[table])


def key_column(table: str) -> str:
    """The first column of a table, which is its key."""
    return schema_of(table).fieldNames()[0]
