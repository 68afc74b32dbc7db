"""Customer and product metrics: debt to liquidity, deposit returns, product
suggestions, card utilisation and active deposit totals.

Each metric is a whole-table job built from Column expressions, computed with
exact decimals and converted to ``double`` only where the result is a ratio.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultframe.functions.columns import full_name, whole_years_between


def debt_to_liquidity(cards: DataFrame, customers: DataFrame, accounts: DataFrame,
                      corrected: bool = False) -> DataFrame:
    """Card debt over account balance, for existing customers with both.

    With ``S`` and ``c`` the card debt sum and card count, and ``L`` and ``a`` the
    balance sum and account count, the bank's joined sums give
    ``(S x a) / (L x c)``; ``corrected=True`` gives ``S / L``. NULL when ``L`` is 0
    or either sum is NULL.
    """
    debt = cards.groupBy("customer_id").agg(F.sum("outstanding").alias("debt"),
                                            F.count(F.lit(1)).alias("card_rows"))
    liq = accounts.groupBy("customer_id").agg(F.sum("balance").alias("liquidity"),
                                              F.count(F.lit(1)).alias("account_rows"))
    both = debt.join(liq, "customer_id").join(customers.select("customer_id"), "customer_id", "left_semi")
    if corrected:
        num, den = F.col("debt"), F.col("liquidity")
    else:
        num = F.col("debt") * F.col("account_rows").cast("decimal(20,0)")
        den = F.col("liquidity") * F.col("card_rows").cast("decimal(20,0)")
    ratio = F.when(F.col("liquidity") != 0, num.cast("double") / den.cast("double"))
    return both.select("customer_id", ratio.alias("debt_to_liquidity"))


def deposit_annual_return(deposits: DataFrame, corrected: bool = False) -> DataFrame:
    """Yearly interest of each fixed deposit; NULL unless the deposit is ``Active``.

    The bank first rounds ``rate / 100`` half up to two places, so 5.99% pays 6%
    and 5.49% pays 5%; that is the default. ``corrected=True`` uses the exact rate.
    Both are computed exactly in decimals and returned as ``double``.
    """
    if corrected:
        value = F.col("amount") * F.col("rate") / F.lit(100)
    else:
        value = F.col("amount") * F.round(F.col("rate") / F.lit(100), 2)
    return deposits.select(
        "customer_id", "deposit_id", "amount", "rate", "status",
        F.when(F.col("status") == "Active", value.cast("double")).alias("annual_return"))


# Account products suggested by completed years of age on the reporting date.
PRODUCT_BY_AGE = (
    (18, "Youth Savings/Checkings - Parental Approval Required"),
    (26, "Student Checking and/or High-Yield Savings"),
    (60, "Standard Checking and High-Yield Savings and Fixed Deposits"),
)
SENIOR_PRODUCT = "Senior Benefits Account"


def product_suggestion(customers: DataFrame, as_of: str = "2025-04-15") -> DataFrame:
    """Suggest an account product from the customer's age in completed years.

    Under 18, 18-25, 26-59 each have a product; everyone else, a NULL birth date
    included, gets the senior product.
    """
    age = whole_years_between("birth_date", F.lit(as_of).cast("date"))
    label = None
    for upper, product in PRODUCT_BY_AGE:
        label = (F.when(age < upper, product) if label is None else label.when(age < upper, product))
    return customers.select("customer_id", full_name().alias("full_name"), age.alias("age"),
                            label.otherwise(SENIOR_PRODUCT).alias("suggested_account"))


def card_utilization(cards: DataFrame) -> DataFrame:
    """Outstanding balance as a percentage of the credit limit, half up to 2 places.

    Never capped: over-limit cards exceed 100. A zero limit gives 0.00.
    """
    pct = F.round(F.col("outstanding") * F.lit(100) / F.col("credit_limit"), 2)
    util = F.when(F.col("credit_limit") == 0, F.lit(0).cast("decimal(12,2)")).otherwise(
        pct.cast("decimal(12,2)"))
    return (cards.select("card_id", "customer_id", "card_type", "outstanding", "credit_limit",
                         util.alias("utilization"))
            .withColumn("utilization_label", F.concat(F.col("utilization").cast("string"), F.lit("%"))))


def active_deposit_total(customers: DataFrame, deposits: DataFrame) -> DataFrame:
    """Each customer's total of ``Active`` deposits, maturity ignored; 0.00 when none."""
    active = (deposits.filter(F.col("status") == "Active").groupBy("customer_id")
              .agg(F.sum("amount").alias("total")))
    return (customers.select("customer_id").join(active, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("total", F.lit(0)).cast("decimal(25,2)").alias("active_deposit_total")))
