"""Row-level security by division. Roles not listed here are denied access."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.settings import Slicers

CFO = "CFO"
ANALYST = "FP&A Analyst"
DIVISION_HEAD = "Division Head"
COMPANY_ROLES = (CFO, ANALYST)
ROLES = (*COMPANY_ROLES, DIVISION_HEAD)


@dataclass(frozen=True)
class User:
    """The user requesting a report. A division head's username is the name of their division."""

    username: str
    role: str

    @property
    def scope(self) -> Slicers:
        """The slicers that `Warehouse.for_user` enforces for this user."""
        if self.role in COMPANY_ROLES:
            return Slicers()
        if self.role == DIVISION_HEAD:
            return Slicers(divisions=[self.username])
        return Slicers(divisions=[], departments=[])

    def may_read_whole(self, table: str) -> bool:
        """Return whether the user may read a table outside the governed metrics. Expenses are not scoped by division."""
        is_unrestricted = table.startswith("dim_") or table == "fact_fx_rates"
        return (
            is_unrestricted
            or self.role in COMPANY_ROLES
            or (self.role == DIVISION_HEAD and table == "fact_opex")
        )


def get_valid_accounts(accounts: DataFrame) -> DataFrame:
    """Return the distinct (username, role) pairs with a non-null username and a known role."""
    is_valid = F.col("username").isNotNull() & F.col("role").isin(*ROLES)
    return accounts.filter(is_valid).select("username", "role").distinct()


def find_user(
    username: str | None, role: str | None = None, accounts: DataFrame | None = None
) -> User:
    """Resolve a user with exactly one known role, taken from `accounts` if provided and from `role` otherwise."""
    roles = [role]
    if accounts is not None:
        roles = [
            account.role
            for account in get_valid_accounts(accounts)
            .filter(F.col("username") == username)
            .collect()
        ]
    if username is None or len(roles) != 1 or roles[0] not in ROLES:
        raise PermissionError(
            f"the reports need a user with one of the roles {ROLES}, which {username!r} is not"
        )
    return User(username, roles[0])


def visible_to(users: DataFrame, figures: DataFrame) -> DataFrame:
    """Join each user (username, role) to the rows of `figures` that their `User.scope` allows.

    Each row is exploded into two `audience` join keys, the company and its own division. Each user
    maps to at most one key, which makes the access rule an equi-join.
    """
    role = F.col("role")
    company_key = F.lit("company")
    division_key = F.concat(F.lit("division:"), "username")
    user_audience = F.when(role.isin(*COMPANY_ROLES), company_key).when(
        role == DIVISION_HEAD, division_key
    )
    row_audience = F.explode(
        F.array(company_key, F.concat(F.lit("division:"), "division"))
    )
    authorized = users.withColumn("audience", user_audience).join(
        figures.withColumn("audience", row_audience), "audience"
    )
    return authorized.drop("audience")


def shown_to_all(users: DataFrame, figures: DataFrame) -> DataFrame:
    """Join each user with a known role to every row of `figures`. Use for data that is not scoped by division."""
    return users.join(figures.withColumn("role", F.explode(F.lit(list(ROLES)))), "role")
