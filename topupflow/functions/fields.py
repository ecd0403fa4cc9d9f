"""Names and fixed values of the top-up log format and its reports."""

# The 26 top-level keys a log record can carry, in the order the log format
# declares them (alphabetical, case-sensitive).
LOG_FIELDS = (
    "bussinessRst", "channelCode", "chargefee", "clientIp", "endReqTime",
    "gateway_id", "idType", "interFacRst", "logOutTime", "orderId",
    "payPhoneNo", "phoneno", "prodCnt", "provinceCode", "rateoperateid",
    "receiveNotifyTime", "requestId", "resultTime", "retMsg", "serverIp",
    "serverPort", "serviceName", "shouldfee", "srcChannel", "startReqTime",
    "sysId",
)

# The eight keys the reports read; parsing only these keeps the JSON parse
# and everything after it narrow.
EVENT_FIELDS = (
    "serviceName", "chargefee", "provinceCode", "gateway_id",
    "startReqTime", "endReqTime", "bussinessRst", "retMsg",
)

# Business definitions: an order is a payment notice with result code 0000,
# a recharge is a recharge request whose message is exactly "成功" (success).
ORDER_SERVICE = "payNotifyReq"
ORDER_OK_CODE = "0000"
RECHARGE_SERVICE = "sendRechargeReq"
RECHARGE_OK_MESSAGE = "成功"

# Label shared by every province code the dimension lacks ("unknown province").
UNKNOWN_PROVINCE = "未知省份"

# Request times are 17-digit local times, yyyyMMddHHmmssSSS, at this offset.
# An absent time stands for the value below, which is the Unix epoch there.
TIME_OFFSET = "+08:00"
ABSENT_TIME = "19700101080000000"
ABSENT_HOUR = "08"

# Micro-batch interval and trailing window lengths, in seconds.
PANE_SECONDS = 6
LAST_HOUR_SECONDS = 60 * 60
LAST_MINUTE_SECONDS = 60

# Default size of the top-provinces report.
TOP_N = 10

# Keys of the key-value overview store: order count, order amount (fen) and
# successful recharge count.
OVERVIEW_ORDER_COUNT_KEY = "充值订单量"
OVERVIEW_ORDER_AMOUNT_KEY = "充值金额"
OVERVIEW_RECHARGE_COUNT_KEY = "充值成功数"

# Reject reasons, in the order they are checked.
BAD_JSON = "bad_json"
BAD_FEE = "bad_fee"
BAD_TIME = "bad_time"

# Default topic of the log.
DEFAULT_TOPIC = "mobile_topup_log"

# Column names of a Kafka record as Spark's Kafka source delivers it.
RECORD_KEY_COLUMNS = ("topic", "partition", "offset")
