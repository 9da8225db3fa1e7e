"""Sequential reference implementation of the game rules, used to verify the Spark jobs."""

import json
import math
import re
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple
from urllib.parse import parse_qs, unquote

from tests.support import assert_same_rows, collect_tuples

CATALOG_ITEMS = {"sword", "potion", "shield"}
_PLAIN_ROUTES = {
    "/": "default",
    "/login": "login",
    "/signup": "signup",
    "/status": "status",
}
_ARGUMENT_ROUTES = {"buy": "buy_item", "join_guild": "join_guild"}


class ParsedRequest(NamedTuple):
    action: str
    path_arg: str | None
    username: str | None
    password: str | None
    session_id: str | None


@dataclass
class Account:
    password: str | None
    last_active: datetime | None = None
    inventory: list[str] = field(default_factory=list)
    guild: str | None = None
    rejected: int = 0
    last_seen: datetime | None = None


def parse_request(request):
    """Extract a request's action and arguments using the standard library's URL parsing."""
    path, _, query = (request.url or "").partition("?")
    action = _PLAIN_ROUTES.get(unquote(path), "none")
    path_arg = None
    if route_match := re.fullmatch("/(buy|join_guild)/([^/]+)", unquote(path)):
        action = _ARGUMENT_ROUTES[route_match[1]]
        path_arg = route_match[2]
    params = {
        name: values[0]
        for name, values in parse_qs(query, keep_blank_values=True).items()
    }
    cookies = [pair.lstrip(" ") for pair in (request.cookie or "").split(";")]
    session_ids = [
        pair.partition("=")[2] or None
        for pair in cookies
        if pair.startswith("session_id=")
    ]
    return ParsedRequest(
        action,
        path_arg,
        params.get("username"),
        params.get("password"),
        [*session_ids, None][0],
    )


@dataclass
class Game:
    limit_seconds: int = 7200
    forgets_days: bool = False
    as_arrived: bool = False
    accounts: dict[str, Account] = field(default_factory=dict)
    sessions: dict[str, str] = field(default_factory=dict)
    outcomes: list[tuple] = field(default_factory=list)
    events: dict[int, dict] = field(default_factory=dict)

    def play(self, requests, deliveries=None):
        """Deduplicate requests by ID and apply them in event-time or arrival order."""
        unique_requests = [
            request
            for _, request in sorted({r.request_id: r for r in requests}.items())
        ]
        if deliveries is not None:
            first_arrivals = dict(sorted(deliveries, reverse=True))
            unique_requests.sort(
                key=lambda r: first_arrivals.get(r.request_id, r.request_ts)
            )
        for request in (
            unique_requests
            if self.as_arrived
            else sorted(unique_requests, key=lambda r: r.request_ts)
        ):
            self._apply(request, parse_request(request))
        return self

    def assert_same_state(self, store):
        """Assert that a ``Store`` has exactly this game's accounts, inventories and sessions."""
        columns = [
            "last_active",
            "guild",
            "inventory",
            "inventory_size",
            "rejected_actions",
        ]
        expected = [
            (
                username,
                account.last_active,
                account.guild,
                account.inventory,
                len(account.inventory),
                account.rejected,
            )
            for username, account in self.accounts.items()
        ]
        assert_same_rows(
            store.users_with_inventories().select("username", *columns), expected
        )
        assert_same_rows(store.sessions, list(self.sessions.items()))

    def assert_same_events(self, topic_records):
        """Assert that the topic records contain each event exactly once, with no duplicate keys."""
        actual_events = [
            (int(key), json.loads(value, object_pairs_hook=_to_dict_with_unique_keys))
            for key, value in collect_tuples(
                topic_records.select("msg_key", "msg_value")
            )
        ]
        assert dict(actual_events) == self.events
        assert len(actual_events) == len(self.events)

    def _apply(self, request, parsed):
        username, outcome = self._identify(parsed)
        if username is not None and outcome == "ok":
            account = self.accounts.setdefault(username, Account(parsed.password))
            outcome = self._admit(account, parsed, request.request_ts)
            account.rejected += outcome in ("expired", "not_in_stock")
        self.outcomes.append(
            (*request[:2], parsed.action, parsed.path_arg, username, outcome)
        )
        if outcome == "ok" and parsed.action != "status":
            standard_headers = zip(
                ["Host", "User-Agent", "Accept", "Cookie"], request[4:8]
            )
            headers = [*standard_headers, *filter(None, request.extra_headers or [])]
            payload = {
                "event_type": parsed.action,
                **self._carry_out(username, parsed, request),
            }
            self.events[request.request_id] = payload | dict(
                h for h in headers if None not in h
            )

    def _identify(self, parsed):
        if parsed.action in ("buy_item", "join_guild"):
            username = self.sessions.get(parsed.session_id)
            checks = {
                "no_cookie": parsed.session_id is None,
                "invalid_session": username is None,
                "invalid_username": username not in self.accounts,
            }
        elif parsed.action in ("signup", "login"):
            username = parsed.username
            account = self.accounts.get(parsed.username)
            checks = {
                "missing_username": username is None,
                "missing_password": parsed.password is None,
                "username_exists": parsed.action == "signup" and account,
                "unknown_username": parsed.action == "login" and not account,
                "wrong_password": account and account.password != parsed.password,
            }
        else:
            username = None
            checks = {"not_found": parsed.action == "none"}
        return username, _first_failed_check(checks)

    def _admit(self, account, parsed, request_ts):
        if account.last_seen and request_ts < account.last_seen:
            return "late"
        account.last_seen = request_ts
        if parsed.action in ("signup", "login"):
            return "ok"
        if account.last_active is None:
            return "never_active"
        idle_seconds = (
            math.floor(request_ts.timestamp()) - account.last_active.timestamp()
        )
        checks = {
            "expired": (idle_seconds % 86_400 if self.forgets_days else idle_seconds)
            > self.limit_seconds,
            "not_in_stock": parsed.action == "buy_item"
            and parsed.path_arg not in CATALOG_ITEMS,
        }
        return _first_failed_check(checks)

    def _carry_out(self, username, parsed, request):
        if username is None:
            return {}
        account = self.accounts[username]
        account.last_active = request.request_ts.replace(microsecond=0)
        if parsed.action == "buy_item":
            account.inventory = [*account.inventory, parsed.path_arg]
            item = {"item_type": parsed.path_arg, "item_quality": "common"}
            return {"username": username, "inventory": account.inventory, **item}
        if parsed.action == "join_guild":
            account.guild = parsed.path_arg
            return {"username": username, "guild_name": parsed.path_arg}
        user_info = {
            "password": account.password,
            "session_datetime": f"{request.request_ts:%F %T}",
            "inventory": account.inventory,
        }
        if parsed.action == "login":
            return {
                "user_info": user_info
                | ({} if account.guild is None else {"guild": account.guild})
            }
        if request.offered_session_id is not None:
            self.sessions[request.offered_session_id] = username
        return {"user_info": user_info, "return_code": "0"}


def _first_failed_check(checks):
    return next((reason for reason, failed in checks.items() if failed), "ok")


def _to_dict_with_unique_keys(pairs):
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)
