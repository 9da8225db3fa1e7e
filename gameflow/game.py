"""Game constants: action names, rule settings and response messages."""

BUY = "buy_item"
JOIN = "join_guild"
SIGNUP = "signup"
LOGIN = "login"
DEFAULT = "default"
STATUS = "status"
NO_ACTION = "none"

# Gameplay actions require a session cookie; account actions use a username and password instead.
PLAY_ACTIONS = (BUY, JOIN)
ACCOUNT_ACTIONS = (SIGNUP, LOGIN)

TOPIC_NAME = "events"
IDLE_TIMEOUT_SECONDS = 7200
TRIGGER_SECONDS = 10
ITEM_QUALITY = "common"
STOCKED_ITEMS = ("sword", "potion", "shield")
SIGNUP_ACCEPTED = "0"
SIGNUP_REFUSED = "1"

# Verbatim server responses. %s is the item for purchases and the username otherwise.
SUCCESS_MESSAGES = {
    DEFAULT: "This is the default response!",
    BUY: "Bought a %s!",
    JOIN: "Joined a Guild!",
    LOGIN: "Login successful! Welcome %s.",
    SIGNUP: "Signup successful! Welcome %s.",
}
FAILURE_HEADINGS = {LOGIN: "Login Failed!", SIGNUP: "Signup Failed!"}
FAILURE_MESSAGES = {
    "no_cookie": "No active session found! Please login.",
    "invalid_session": "Invalid session! Please login.",
    "invalid_username": "Invalid username! Please login.",
    "never_active": "Invalid user session! Please login.",
    "expired": "Expired user session! Please login.",
    "not_in_stock": "The store does not have that item in stock.",
    "missing_username": "Please provide a username.",
    "missing_password": "Please provide a password.",
    "unknown_username": "This username does not exist. Please signup.",
    "wrong_password": "This password is incorrect.",
    "username_exists": "This username already exists.",
}
