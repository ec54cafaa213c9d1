"""Checkout and return processing over tables of requests.

The source system handles one request per procedure call: a checkout lends a
book whose status is 'yes' and sets it to 'no'; a return records the return
and sets the loan's book to 'yes'. Here a whole log of requests is applied at
once, with the same outcome for every request as if the calls had run one at
a time in ``seq`` order.

How the order is kept without a per-request loop:

* Rules that do not depend on book state (ids already used or stored,
  unknown member, employee, book or loan) are joins and a first-use
  aggregate per id.
* Every request that passes them is a *state event* on an ISBN: a checkout
  leaves the book unavailable (it either lends it or finds it lent), an
  accepted return leaves it available. So a checkout succeeds exactly when
  the last earlier state event on its ISBN is a return, or there is none and
  the stored status is available.
* "Last earlier event" is a running maximum of (seq, state). It is computed
  in two levels over seq buckets, so a hot ISBN is split across tasks
  instead of landing in one window partition.
* A return of a loan created by this run's own checkout is accepted only if
  that checkout succeeded, which in turn may depend on earlier such
  returns. Each such dependency is a link from a checkout to an earlier one;
  chains of links are settled by pointer doubling, so a book lent and returned
  n times takes about log2(n) rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import AVAILABLE, UNAVAILABLE, is_available
from shelfmark.session import ensure_checkpoint_dir
from shelfmark.sources.schemas import ISSUE_REQUESTS, RETURN_REQUESTS
from shelfmark.sources.tables import Library

ID_WIDTH = 10

# Outcomes, in the order the rules are checked.
ISSUED, RETURNED = "issued", "returned"
DUPLICATE_ID, UNKNOWN_MEMBER, UNKNOWN_EMPLOYEE = "duplicate_id", "unknown_member", "unknown_employee"
UNKNOWN_BOOK, UNAVAILABLE_BOOK, UNKNOWN_LOAN = "unknown_book", "unavailable", "unknown_loan"

def checkout_message() -> F.Column:
    """The line a checkout call reports back to the desk."""
    return (F.when(F.col("outcome") == ISSUED,
                   F.concat(F.lit("Book issued: "), F.coalesce("book_title", "isbn")))
            .when(F.col("outcome") == UNAVAILABLE_BOOK,
                  F.concat(F.lit("Book not available: "), F.col("isbn")))
            .otherwise(F.concat(F.lit("Checkout refused: "), F.col("outcome"))))


def return_message() -> F.Column:
    """The line a return call reports back to the desk."""
    return (F.when(F.col("outcome") == RETURNED,
                   F.concat(F.lit("Return recorded for loan "), F.col("issued_id")))
            .otherwise(F.concat(F.lit("Return refused: "), F.col("outcome"))))


@dataclass
class RequestResult:
    """New tables and one outcome per request."""

    outcomes: DataFrame      # seq, kind, request_id, issued_id, outcome
    loans: DataFrame         # issued_status with the new loans appended
    returns: DataFrame       # return_status with the new returns appended
    books: DataFrame         # books with final statuses
    new_loans: DataFrame     # the loans this run added
    new_returns: DataFrame   # the returns this run added
    status_writes: DataFrame  # isbn, status, seq: the last status each touched book received
    checkouts: DataFrame     # per checkout request: seq, issued_id, isbn, member_id, received_at, outcome, message
    return_outcomes: DataFrame  # per return request: seq, return_id, issued_id, received_at, outcome, message


def empty_issue_requests(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ISSUE_REQUESTS.schema)


def empty_return_requests(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RETURN_REQUESTS.schema)


def _first_use(requests: DataFrame, id_col: str) -> DataFrame:
    """(id, seq) of the first request using each id; the pair is unique, so joining
    back on it meets no hot key however often a client retried."""
    return (requests.where(F.col(id_col).isNotNull())
            .groupBy(id_col).agg(F.min("seq").alias("seq"))
            .withColumn("_first", F.lit(True)))


def _present(df: DataFrame, col: str, alias: str, flag: str, among: DataFrame) -> DataFrame:
    """Distinct non-NULL keys of ``df`` that the requests (``among``, a column
    named ``alias``) ask about, flagged. The stored table is semi-joined to the
    requested keys before the distinct, so the work follows the number of
    requests: with a small request batch the key list is broadcast and the
    stored table is only scanned and filtered, never shuffled."""
    wanted = among.select(alias).where(F.col(alias).isNotNull()).distinct()
    return (df.where(F.col(col).isNotNull()).select(F.col(col).alias(alias))
            .join(wanted, alias, "left_semi").distinct()
            .withColumn(flag, F.lit(True)))


def judge_checkouts(issues: DataFrame, lib: Library, used_ids: DataFrame | None = None) -> DataFrame:
    """Checkout requests with the first failing state-free rule (or NULL).

    used_ids (issued_id): ids taken by checkout requests of earlier batches,
    refused ones included; they count as used like stored loan ids.
    """
    taken = lib.loans.select("issued_id")
    if used_ids is not None:
        taken = taken.unionByName(used_ids.select("issued_id"))
    stored = _present(taken, "issued_id", "issued_id", "_stored", issues)
    members = _present(lib.members, "member_id", "member_id", "_member", issues)
    staff = _present(lib.employees, "emp_id", "emp_id", "_emp", issues)
    books = (lib.books.join(issues.select("isbn").where(F.col("isbn").isNotNull()).distinct(),
                            "isbn", "left_semi")
             .select("isbn", F.lit(True).alias("_book"), "book_title",
                     is_available("status").alias("initial")))
    reqs = (issues.join(_first_use(issues, "issued_id"), ["issued_id", "seq"], "left")
            .join(stored, "issued_id", "left")
            .join(members, "member_id", "left")
            .join(staff, "emp_id", "left")
            .join(books, "isbn", "left"))
    rule = (F.when(F.col("issued_id").isNull() | (F.char_length("issued_id") > ID_WIDTH)
                   | F.col("_stored").isNotNull() | F.col("_first").isNull(), DUPLICATE_ID)
            .when(F.col("member_id").isNotNull() & F.col("_member").isNull(), UNKNOWN_MEMBER)
            .when(F.col("emp_id").isNotNull() & F.col("_emp").isNull(), UNKNOWN_EMPLOYEE)
            .when(F.col("isbn").isNull() | F.col("_book").isNull(), UNKNOWN_BOOK))
    return reqs.select("seq", "received_at", "issued_id", "member_id", "isbn", "emp_id",
                       "book_title", "initial", rule.alias("rule"))


def judge_returns(returns_req: DataFrame, lib: Library, checkouts: DataFrame,
                  used_ids: DataFrame | None = None) -> DataFrame:
    """Return requests with their state-free rule and what they return.

    kind_of_loan: 'stored' (a loan in issued_status), 'new' (the issued_id of an
    earlier checkout request of this run that passed the state-free rules; it
    counts only if that checkout is issued), or NULL (unknown loan).
    """
    taken = lib.returns.select("return_id")
    if used_ids is not None:
        taken = taken.unionByName(used_ids.select("return_id"))
    stored_returns = _present(taken, "return_id", "return_id", "_stored", returns_req)
    stored_loans = _present(lib.loans, "issued_id", "issued_id", "_loan", returns_req)
    candidates = (checkouts.where(F.col("rule").isNull())
                  .select("issued_id", F.col("seq").alias("target_seq"),
                          F.col("isbn").alias("target_isbn")))
    reqs = (returns_req.join(_first_use(returns_req, "return_id"), ["return_id", "seq"], "left")
            .join(stored_returns, "return_id", "left")
            .join(stored_loans, "issued_id", "left")
            .join(candidates, "issued_id", "left"))
    new_loan = F.col("target_seq").isNotNull() & (F.col("target_seq") < F.col("seq"))
    rule = (F.when(F.col("return_id").isNull() | (F.char_length("return_id") > ID_WIDTH)
                   | F.col("_stored").isNotNull() | F.col("_first").isNull(), DUPLICATE_ID)
            .when(F.col("_loan").isNull() & ~F.coalesce(new_loan, F.lit(False)), UNKNOWN_LOAN))
    kind = F.when(F.col("_loan").isNotNull(), "stored").when(new_loan, "new")
    return reqs.select("seq", "received_at", "return_id", "issued_id", rule.alias("rule"),
                       F.when(rule.isNull(), kind).alias("loan_kind"),
                       F.when(rule.isNull() & new_loan & F.col("_loan").isNull(),
                              F.col("target_seq")).alias("target_seq"),
                       F.when(rule.isNull() & new_loan & F.col("_loan").isNull(),
                              F.col("target_isbn")).alias("target_isbn"))


def seq_splits(events: DataFrame, rows_per_bucket: int) -> list[float] | None:
    """Bucket boundaries over seq (approximate quantiles of all events) so that
    each seq range holds about ``rows_per_bucket`` events; None when one bucket
    suffices. The boundaries are a bounded list of numbers, one per bucket."""
    total = events.count()
    n = total // max(1, rows_per_bucket)
    if n <= 1:
        return None
    probs = [i / n for i in range(1, n)]
    cuts = sorted(set(events.select(F.col("seq").cast("double").alias("s"))
                      .approxQuantile("s", probs, min(0.001, 0.25 / n))))
    return [-float("inf")] + cuts + [float("inf")] if cuts else None


def last_state_before(events: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """For each event, the state set by the last earlier state event on its ISBN.

    events: isbn, seq, state (boolean; NULL for events that set nothing).
    Adds ``prior_state`` and ``prior_seq``, the state and seq of that event (NULL
    when no earlier event set a state). With ``splits``, the running maximum is taken within (isbn, seq bucket) and
    combined with a prefix over the per-bucket maxima, so no task holds more
    than one bucket of a hot ISBN.
    """
    marked = events.withColumn("_mark", F.when(F.col("state").isNotNull(),
                                               F.struct("seq", "state")))
    if splits is None:
        w = Window.partitionBy("isbn").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        return _with_prior(marked.withColumn("_prior", F.max("_mark").over(w))).drop("_mark")
    bucketizer = Bucketizer(splits=splits, inputCol="_s", outputCol="bucket")
    bucketed = bucketizer.transform(marked.withColumn("_s", F.col("seq").cast("double"))).drop("_s")
    inner = Window.partitionBy("isbn", "bucket").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_in", F.max("_mark").over(inner))
    summary = (bucketed.groupBy("isbn", "bucket").agg(F.max("_mark").alias("_last"))
               .withColumn("_before", F.max("_last").over(
                   Window.partitionBy("isbn").orderBy("bucket").rowsBetween(
                       Window.unboundedPreceding, -1)))
               .select("isbn", "bucket", "_before"))
    joined = within.join(summary, ["isbn", "bucket"], "left")
    return _with_prior(joined.withColumn("_prior", F.greatest("_in", "_before"))).drop(
        "_mark", "_in", "_before", "bucket")


def _with_prior(df: DataFrame) -> DataFrame:
    return (df.withColumn("prior_state", F.col("_prior.state"))
            .withColumn("prior_seq", F.col("_prior.seq")).drop("_prior"))


def settle_links(links: DataFrame) -> DataFrame:
    """Decides checkouts that depend on earlier checkouts.

    links: seq, target_seq, target_issued. A checkout is issued if any of its
    targets is; target_issued is NULL where the target has links itself. Returns
    (seq, issued).

    In each round a link to a checkout with one open target moves on to that
    target, so distances double and chains settle in logarithmic time. A checkout
    with several open targets waits until all but one are known, or one is
    issued. The earliest open checkout always settles, so the rounds end.
    """
    is_open = F.col("target_issued").isNull()
    links = links.checkpoint()
    while True:
        open_target = F.when(is_open, F.col("target_seq"))
        nodes = (links.groupBy("seq")
                 .agg(F.bool_or("target_issued").alias("_any"), F.min(open_target).alias("_first"),
                      F.max(open_target).alias("_last"))
                 .select("seq", F.when(F.col("_any"), True).when(F.col("_first").isNull(), False)
                         .alias("issued"),
                         F.when(F.col("_first") == F.col("_last"), F.col("_first")).alias("_next")))
        if links.where(is_open).isEmpty():
            return nodes.select("seq", "issued")
        targets = nodes.select(F.col("seq").alias("target_seq"), "issued", "_next")
        moved = (links.where(is_open).join(targets, "target_seq")
                 .select("seq", F.when(F.col("issued").isNull(), F.col("_next")).alias("_next"),
                         "target_seq", F.col("issued").alias("target_issued"))
                 .select("seq", F.coalesce("_next", "target_seq").alias("target_seq"), "target_issued"))
        links = links.where(~is_open).unionByName(moved).distinct().checkpoint()


def resolve_events(events: DataFrame, initial: DataFrame,
                   rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Decides every checkout (issued or not) and every return of a new loan.

    events: isbn, seq, kind ('checkout', 'stored_return', 'new_return'),
    target_seq (the checkout a new_return needs).
    initial: isbn, initial (stored availability).
    Returns isbn, seq, kind, issued (for checkouts) and accepted (for returns).

    A checkout leaves its book unavailable and a stored return leaves it
    available, whatever came before. So a checkout is issued if the last such
    event before it was a stored return, or if a return since then belongs to a
    checkout that was issued.
    """
    ensure_checkpoint_dir(events.sparkSession)
    events = events.checkpoint()
    kind = F.col("kind")
    state = F.when(kind == "checkout", False).when(kind == "stored_return", True)
    placed = (last_state_before(events.withColumn("state", state), seq_splits(events, rows_per_bucket))
              .join(initial, "isbn", "left").checkpoint())

    checkouts = placed.where(kind == "checkout").select(
        "isbn", "seq", "prior_seq", F.coalesce("prior_state", "initial", F.lit(False)).alias("free"))
    since = placed.where(kind == "new_return").select("prior_seq", "target_seq").distinct()
    # Both follow the same event, and the next checkout ends the stretch after it.
    links = (checkouts.where(~F.col("free")).join(since, "prior_seq")
             .select("seq", "target_seq").checkpoint())
    linked = links.select("seq").distinct().withColumn("_linked", F.lit(True))
    known = (checkouts.join(linked, "seq", "left")
             .select("isbn", "seq", F.when(F.col("_linked").isNull(), F.col("free")).alias("issued"))
             .checkpoint())
    settled = settle_links(links.join(
        known.select(F.col("seq").alias("target_seq"), F.col("issued").alias("target_issued")), "target_seq"))
    decided = (known.join(settled.withColumnRenamed("issued", "_settled"), "seq", "left")
               .select("isbn", "seq", F.coalesce("issued", "_settled").alias("issued")).checkpoint())

    nothing = F.lit(None).cast("boolean")
    returns = (placed.where(kind != "checkout").select("isbn", "seq", "kind", "target_seq")
               .join(decided.select(F.col("seq").alias("target_seq"), "issued"), "target_seq", "left")
               .select("isbn", "seq", "kind", nothing.alias("issued"),
                       ((kind == "stored_return") | F.col("issued")).alias("accepted")))
    return decided.select("isbn", "seq", F.lit("checkout").alias("kind"), "issued",
                          nothing.alias("accepted")).unionByName(returns)


def apply_requests(lib: Library, issues: DataFrame, returns_req: DataFrame,
                   rows_per_bucket: int = 1_000_000, used_issue_ids: DataFrame | None = None,
                   used_return_ids: DataFrame | None = None) -> RequestResult:
    """Applies checkout and return requests together, as if called one at a time in seq order.

    used_issue_ids / used_return_ids: ids consumed by requests applied earlier
    (for example by previous stream batches), which count as already used.
    """
    ensure_checkpoint_dir(issues.sparkSession)
    checkouts = judge_checkouts(issues, lib, used_issue_ids).checkpoint()
    rets = judge_returns(returns_req, lib, checkouts, used_return_ids).checkpoint()

    valid_checkouts = checkouts.where(F.col("rule").isNull()).select(
        "isbn", "seq", F.lit("checkout").alias("kind"), F.lit(None).cast("bigint").alias("target_seq"))
    returned_ids = rets.where(F.col("loan_kind") == "stored").select("issued_id").distinct()
    loan_books = (lib.loans.where(F.col("issued_id").isNotNull() & F.col("issued_book_isbn").isNotNull())
                  .select("issued_id", F.col("issued_book_isbn").alias("isbn"))
                  .join(returned_ids, "issued_id", "left_semi").distinct()
                  .join(lib.books.select("isbn"), "isbn", "left_semi"))
    stored_returns = (rets.where(F.col("loan_kind") == "stored").select("seq", "issued_id")
                      .join(loan_books, "issued_id", "inner")
                      .select("isbn", "seq", F.lit("stored_return").alias("kind"),
                              F.lit(None).cast("bigint").alias("target_seq")))
    new_returns = (rets.where(F.col("loan_kind") == "new")
                   .select(F.col("target_isbn").alias("isbn"), "seq",
                           F.lit("new_return").alias("kind"), "target_seq"))
    events = valid_checkouts.unionByName(stored_returns).unionByName(new_returns)
    initial = lib.books.select("isbn", is_available("status").alias("initial"))
    # Materialized once: the outcomes, new rows and final statuses all read it.
    resolved = resolve_events(events, initial, rows_per_bucket).checkpoint()

    issued = (resolved.where(F.col("kind") == "checkout")
              .select("seq", F.col("issued").alias("_issued")))
    new_acc = (resolved.where(F.col("kind") == "new_return")
               .select("seq", F.col("accepted").alias("_acc")))
    checkout_out = (checkouts.join(issued, "seq", "left")
                    .withColumn("outcome", F.coalesce(
                        F.col("rule"), F.when(F.col("_issued"), ISSUED).otherwise(UNAVAILABLE_BOOK)))
                    .drop("_issued").checkpoint())
    return_out = (rets.join(new_acc, "seq", "left")
                  .withColumn("outcome", F.coalesce(
                      F.col("rule"),
                      F.when((F.col("loan_kind") == "stored") | F.col("_acc"), RETURNED)
                      .otherwise(UNKNOWN_LOAN)))
                  .drop("_acc").checkpoint())

    outcomes = (checkout_out.select("seq", F.lit("checkout").alias("kind"),
                                    F.col("issued_id").alias("request_id"), "issued_id", "outcome")
                .unionByName(return_out.select("seq", F.lit("return").alias("kind"),
                                               F.col("return_id").alias("request_id"), "issued_id",
                                               "outcome")))

    new_loans = checkout_out.where(F.col("outcome") == ISSUED).select(
        "issued_id", F.col("member_id").alias("issued_member_id"),
        F.col("book_title").alias("issued_book_name"), F.to_date("received_at").alias("issued_date"),
        F.col("isbn").alias("issued_book_isbn"), F.col("emp_id").alias("issued_emp_id"))
    new_returns_rows = return_out.where(F.col("outcome") == RETURNED).select(
        "return_id", "issued_id", F.lit(None).cast("string").alias("return_book_name"),
        F.to_date("received_at").alias("return_date"),
        F.lit(None).cast("string").alias("return_book_isbn"))

    writes = (resolved.where(((F.col("kind") == "checkout") & F.col("issued"))
                             | ((F.col("kind") != "checkout") & F.col("accepted")))
              .groupBy("isbn")
              .agg(F.max(F.struct("seq", F.when(F.col("kind") == "checkout", UNAVAILABLE)
                                  .otherwise(AVAILABLE).alias("status"))).alias("_last"))
              .select("isbn", F.col("_last.status").alias("_new_status"),
                      F.col("_last.seq").alias("seq")))
    books = (lib.books.join(writes.drop("seq"), "isbn", "left")
             .withColumn("status", F.coalesce("_new_status", "status"))
             .select(*lib.books.columns))

    return RequestResult(
        outcomes=outcomes,
        loans=lib.loans.unionByName(new_loans),
        returns=lib.returns.unionByName(new_returns_rows),
        books=books,
        new_loans=new_loans,
        new_returns=new_returns_rows,
        status_writes=writes.select("isbn", F.col("_new_status").alias("status"), "seq"),
        checkouts=checkout_out.select("seq", "issued_id", "isbn", "member_id", "received_at",
                                      "outcome", checkout_message().alias("message")),
        return_outcomes=return_out.select("seq", "return_id", "issued_id", "received_at",
                                          "outcome", return_message().alias("message")))


def process_checkouts(lib: Library, issues: DataFrame) -> RequestResult:
    """Checkout requests alone, in seq order."""
    return apply_requests(lib, issues, empty_return_requests(issues.sparkSession))


def process_returns(lib: Library, returns_req: DataFrame) -> RequestResult:
    """Return requests alone, in seq order."""
    return apply_requests(lib, empty_issue_requests(returns_req.sparkSession), returns_req)


def unmet_demand(checkouts: DataFrame) -> DataFrame:
    """Per ISBN with refused-as-unavailable requests: how many, by how many members,
    and how many of its requests were issued."""
    return (checkouts.where(F.col("isbn").isNotNull())
            .groupBy("isbn")
            .agg(F.count_if(F.col("outcome") == UNAVAILABLE_BOOK).alias("refused_requests"),
                 F.count_distinct(F.when(F.col("outcome") == UNAVAILABLE_BOOK, F.col("member_id")))
                 .alias("refused_members"),
                 F.count_if(F.col("outcome") == ISSUED).alias("issued_requests"))
            .where(F.col("refused_requests") > 0))


def outcome_daily(result: RequestResult) -> DataFrame:
    """Requests per day of receipt, kind and outcome."""
    c = result.checkouts.select(F.to_date("received_at").alias("day"),
                                F.lit("checkout").alias("kind"), "outcome")
    r = result.return_outcomes.select(F.to_date("received_at").alias("day"),
                                      F.lit("return").alias("kind"), "outcome")
    return (c.unionByName(r).groupBy("day", "kind", "outcome")
            .agg(F.count(F.lit(1)).alias("requests")))
