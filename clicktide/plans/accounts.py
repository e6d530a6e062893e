"""Account, session and link upkeep jobs, and the per-row text helpers applied to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.text import initials, is_routable_slug, normalize_url, slugify
from clicktide.operators import accounts as ops
from clicktide.operators import links as link_ops
from clicktide.plans.common import Tables
from clicktide.plans.reports import INITIALS_SQL, ROUTABLE_SQL

# Time at which sessions are judged valid by the session jobs.
SESSIONS_AS_OF = "2026-06-06 00:00:00"

_EDGE = r"^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$"
SLUG_SQL = "trim(regexp_replace(lower(replace(coalesce(username, ''), 'İ', 'i')), '[^a-z0-9]+', '-', 'g'), '-')"
NORMALIZED_URL_SQL = f"""CASE WHEN starts_with(lower(u), 'http://') OR starts_with(lower(u), 'https://')
            OR starts_with(lower(u), 'mailto:') OR starts_with(lower(u), 'tel:') OR starts_with(u, '/')
       THEN u ELSE 'https://' || u END"""

SIGNUP_WALK_SQL = f"""
forms AS (
  SELECT seq, user_id, "at", coalesce(email, '') AS email, coalesce(username, '') AS username,
         coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
         {SLUG_SQL} AS slug, lower(coalesce(email, '')) AS email_key
  FROM account_forms WHERE kind = 'signup'),
steps AS (
  SELECT *, row_number() OVER (ORDER BY seq) AS k,
         slug <> ''
         AND email_key NOT IN (SELECT lower(email) FROM accounts)
         AND username NOT IN (SELECT username FROM accounts)
         AND slug NOT IN (SELECT slug FROM accounts) AS eligible
  FROM forms),
walk(k, emails, usernames, slugs, ok) AS (
  SELECT 0::BIGINT, []::VARCHAR[], []::VARCHAR[], []::VARCHAR[], false
  UNION ALL
  SELECT s.k,
         CASE WHEN s.eligible AND NOT list_contains(w.emails, s.email_key) AND NOT list_contains(w.usernames, s.username)
                   AND NOT list_contains(w.slugs, s.slug) THEN list_append(w.emails, s.email_key) ELSE w.emails END,
         CASE WHEN s.eligible AND NOT list_contains(w.emails, s.email_key) AND NOT list_contains(w.usernames, s.username)
                   AND NOT list_contains(w.slugs, s.slug) THEN list_append(w.usernames, s.username) ELSE w.usernames END,
         CASE WHEN s.eligible AND NOT list_contains(w.emails, s.email_key) AND NOT list_contains(w.usernames, s.username)
                   AND NOT list_contains(w.slugs, s.slug) THEN list_append(w.slugs, s.slug) ELSE w.slugs END,
         s.eligible AND NOT list_contains(w.emails, s.email_key) AND NOT list_contains(w.usernames, s.username)
                   AND NOT list_contains(w.slugs, s.slug)
  FROM walk w JOIN steps s ON s.k = w.k + 1),
accepted AS (SELECT s.* FROM steps s JOIN walk w ON w.k = s.k WHERE w.ok)"""

REGISTER_ACCOUNTS_SQL = f"""WITH RECURSIVE {SIGNUP_WALK_SQL}
SELECT user_id AS id, email, username, slug, first_name, last_name, '' AS bio,
       '#56738c' AS profile_color, "at" AS created_at, "at" AS updated_at
FROM accepted"""

SIGNUP_REASONS_SQL = """SELECT seq, reason FROM (
  SELECT f.seq,
         CASE WHEN f.slug = '' THEN 'empty_slug'
              WHEN f.email_key IN (SELECT lower(email) FROM accounts)
                   OR EXISTS (SELECT 1 FROM accepted a WHERE a.email_key = f.email_key AND a.seq < f.seq) THEN 'email_taken'
              WHEN f.username IN (SELECT username FROM accounts)
                   OR EXISTS (SELECT 1 FROM accepted a WHERE a.username = f.username AND a.seq < f.seq) THEN 'username_taken'
              WHEN f.slug IN (SELECT slug FROM accounts)
                   OR EXISTS (SELECT 1 FROM accepted a WHERE a.slug = f.slug AND a.seq < f.seq) THEN 'slug_taken'
         END AS reason
  FROM forms f)
WHERE reason IS NOT NULL"""

SIGNUP_REJECTIONS_SQL = f"""WITH RECURSIVE {SIGNUP_WALK_SQL}
{SIGNUP_REASONS_SQL}"""

SIGNUP_FUNNEL_DAILY_SQL = f"""WITH RECURSIVE {SIGNUP_WALK_SQL},
reasons AS ({SIGNUP_REASONS_SQL})
SELECT CAST(f."at" AS DATE) AS day, count(*) AS signups,
       count(*) FILTER (WHERE r.reason IS NULL) AS accepted,
       count(*) FILTER (WHERE r.reason = 'empty_slug') AS empty_slug,
       count(*) FILTER (WHERE r.reason = 'email_taken') AS email_taken,
       count(*) FILTER (WHERE r.reason = 'username_taken') AS username_taken,
       count(*) FILTER (WHERE r.reason = 'slug_taken') AS slug_taken
FROM forms f LEFT JOIN reasons r ON r.seq = f.seq
GROUP BY 1"""

APPLY_PROFILE_EDITS_SQL = """WITH edits AS (
  SELECT user_id, arg_max(coalesce(first_name, ''), seq) AS first_name, arg_max(coalesce(last_name, ''), seq) AS last_name,
         arg_max(coalesce(bio, ''), seq) AS bio, arg_max("at", seq) AS "at"
  FROM account_forms WHERE kind = 'profile' GROUP BY user_id)
SELECT a.id, a.email, a.username, a.slug,
       CASE WHEN e.user_id IS NULL THEN a.first_name ELSE e.first_name END AS first_name,
       CASE WHEN e.user_id IS NULL THEN a.last_name ELSE e.last_name END AS last_name,
       CASE WHEN e.user_id IS NULL THEN a.bio ELSE e.bio END AS bio,
       a.profile_color, a.created_at,
       CASE WHEN e.user_id IS NULL THEN a.updated_at ELSE e.at END AS updated_at
FROM accounts a LEFT JOIN edits e ON e.user_id = a.id"""

CREATE_LINKS_SQL = f"""WITH last AS (SELECT user_id, max(position) AS p FROM link_catalog GROUP BY user_id),
subs AS (
  SELECT *, regexp_replace(coalesce(url, ''), '{_EDGE}', '', 'g') AS u,
         row_number() OVER (PARTITION BY user_id ORDER BY seq) AS nth
  FROM link_submissions)
SELECT s.seq, s.id, s.user_id, coalesce(s.title, '') AS title, {NORMALIZED_URL_SQL} AS url,
       CAST(coalesce(l.p, -1) + s.nth AS INTEGER) AS position, coalesce(s.public_raw = 'on', false) AS public,
       '#3b82f6' AS icon_color, CAST(0 AS BIGINT) AS click_count, s.at AS created_at, s.at AS updated_at
FROM subs s LEFT JOIN last l ON l.user_id = s.user_id"""

NORMALIZE_LINK_URLS_SQL = f"""SELECT seq, {NORMALIZED_URL_SQL} AS url FROM (
  SELECT seq, regexp_replace(coalesce(url, ''), '{_EDGE}', '', 'g') AS u FROM link_submissions)"""

MATCH_LOGINS_BY_EMAIL_SQL = """SELECT r.seq, a.id AS user_id
FROM auth_requests r JOIN accounts a ON lower(r.email) = lower(a.email)
WHERE r.kind = 'login' AND coalesce(r.email, '') <> ''"""

OPEN_LOGIN_SESSIONS_SQL = """SELECT r.session_id AS id, min(a.id) AS user_id, r.ip_address, r.user_agent,
       r.at + INTERVAL 720 HOUR AS expires_at, r.at AS created_at
FROM auth_requests r JOIN accounts a ON lower(r.email) = lower(a.email)
WHERE r.kind = 'login' AND coalesce(r.email, '') <> ''
GROUP BY r.seq, r.session_id, r.ip_address, r.user_agent, r.at"""

REVOKE_SESSIONS_SQL = """SELECT * FROM login_sessions s
WHERE NOT EXISTS (SELECT 1 FROM auth_requests r WHERE r.kind = 'logout' AND r.session_id = s.id)"""

RESOLVE_SESSIONS_SQL = f"""SELECT s.id AS session_id, s.user_id, a.email, a.slug, a.first_name, a.last_name
FROM login_sessions s JOIN accounts a ON a.id = s.user_id
WHERE s.expires_at > TIMESTAMPTZ '{SESSIONS_AS_OF}+00'"""

ACTIVE_SESSIONS_PER_ACCOUNT_SQL = f"""WITH live AS (
  SELECT * FROM login_sessions s
  WHERE s.expires_at > TIMESTAMPTZ '{SESSIONS_AS_OF}+00'
    AND NOT EXISTS (SELECT 1 FROM auth_requests r WHERE r.kind = 'logout' AND r.session_id = s.id))
SELECT a.id AS user_id, count(l.id) AS active_sessions, max(l.created_at) AS last_created_at
FROM accounts a LEFT JOIN live l ON l.user_id = a.id GROUP BY a.id"""

EMAIL_CASE_COLLISIONS_SQL = """SELECT lower(email) AS email_lower, list(id ORDER BY id) AS accounts, count(*) AS n
FROM accounts GROUP BY lower(email) HAVING count(*) >= 2"""

IDLE_ACCOUNTS_SQL = """SELECT id, slug, created_at FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM link_catalog l WHERE l.user_id = a.id)
  AND NOT EXISTS (SELECT 1 FROM click_log c WHERE c.user_id = a.id)"""

LINK_POSITION_CONFLICTS_SQL = """SELECT user_id, position, list(id ORDER BY id) AS link_ids, count(*) AS n
FROM link_catalog GROUP BY user_id, position HAVING count(*) >= 2"""

SESSION_ACTIVITY_DAILY_SQL = """WITH opened AS (
  SELECT DISTINCT r.seq FROM auth_requests r JOIN accounts a ON lower(r.email) = lower(a.email)
  WHERE r.kind = 'login' AND coalesce(r.email, '') <> '')
SELECT CAST(r."at" AS DATE) AS day,
       count(*) FILTER (WHERE r.kind = 'login') AS logins,
       count(*) FILTER (WHERE r.kind = 'login' AND r.seq IN (SELECT seq FROM opened)) AS sessions_opened,
       count(*) FILTER (WHERE r.kind = 'logout') AS logouts,
       count(*) FILTER (WHERE r.kind = 'logout' AND r.session_id IN (SELECT id FROM login_sessions)) AS sessions_revoked
FROM auth_requests r GROUP BY 1"""

ACCOUNT_INITIALS_SQL = f"SELECT id, {INITIALS_SQL} AS initials FROM accounts"

SLUGIFY_USERNAMES_SQL = f"SELECT seq, {SLUG_SQL} AS slug FROM account_forms WHERE kind = 'signup'"

ROUTABLE_SLUGS_SQL = f"SELECT id, slug FROM accounts WHERE {ROUTABLE_SQL}"


def register_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts created from sign-up forms that pass the slug and uniqueness rules."""
    t = Tables(spark, root)
    return ops.registered_accounts(ops.accept_signups(t.account_forms, t.accounts))


def signup_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected sign-up with the first rule it breaks."""
    t = Tables(spark, root)
    accepted = ops.accept_signups(t.account_forms, t.accounts)
    return ops.signup_rejections(t.account_forms, t.accounts, accepted)


def apply_profile_edits(spark: SparkSession, root: str) -> DataFrame:
    """The account table after the latest profile edit of each account."""
    t = Tables(spark, root)
    return ops.apply_profile_edits(t.accounts, t.account_forms)


def create_links(spark: SparkSession, root: str) -> DataFrame:
    """New links from submission forms, appended at the end of each owner's list."""
    t = Tables(spark, root)
    return link_ops.create_links(t.link_submissions, t.link_catalog)


def normalize_link_urls(spark: SparkSession, root: str) -> DataFrame:
    """Normalized URL of every link submission."""
    t = Tables(spark, root)
    return t.link_submissions.select("seq", normalize_url("url").alias("url"))


def match_logins_by_email(spark: SparkSession, root: str) -> DataFrame:
    """(login, account) pairs matched by case-insensitive email."""
    t = Tables(spark, root)
    return ops.match_logins(t.auth_requests, t.accounts).select("seq", "user_id")


def open_login_sessions(spark: SparkSession, root: str) -> DataFrame:
    """A 30-day session for every matched login."""
    t = Tables(spark, root)
    return ops.open_sessions(t.auth_requests, t.accounts)


def revoke_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The session table without sessions named by logouts."""
    t = Tables(spark, root)
    return ops.revoke_sessions(t.login_sessions, t.auth_requests)


def resolve_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions valid at the session cut-off time, with their account."""
    t = Tables(spark, root)
    return ops.resolve_sessions(t.login_sessions, t.accounts, SESSIONS_AS_OF)


def active_sessions_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Unexpired, not logged-out sessions per account at the session cut-off time."""
    t = Tables(spark, root)
    return ops.active_sessions_per_account(t.accounts, t.login_sessions, t.auth_requests, SESSIONS_AS_OF)


def email_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Account emails that collide when case is ignored."""
    return ops.email_case_collisions(Tables(spark, root).accounts)


def idle_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with no links and no clicks."""
    t = Tables(spark, root)
    return ops.idle_accounts(t.accounts, t.link_catalog, t.click_log)


def link_position_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Positions shared by several links of one owner."""
    return link_ops.position_conflicts(Tables(spark, root).link_catalog)


def account_initials(spark: SparkSession, root: str) -> DataFrame:
    """Upper-cased initials of every account."""
    return Tables(spark, root).accounts.select("id", initials("first_name", "last_name").alias("initials"))


def slugify_usernames(spark: SparkSession, root: str) -> DataFrame:
    """URL slug of every username on a sign-up form."""
    forms = Tables(spark, root).account_forms
    return forms.filter(F.col("kind") == "signup").select("seq", slugify("username").alias("slug"))


def routable_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose slug can be served as a profile path."""
    return Tables(spark, root).accounts.filter(is_routable_slug("slug")).select("id", "slug")


def session_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: logins, sessions opened, logouts and sessions revoked."""
    t = Tables(spark, root)
    return ops.session_activity_daily(t.auth_requests, t.accounts, t.login_sessions)


def signup_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: sign-up forms, accepted accounts and rejections by first broken rule."""
    t = Tables(spark, root)
    return ops.signup_funnel_daily(t.account_forms, t.accounts)
