"""Definitions of the supported bridges and their deposit and fill decoders."""

from bridgeflow.bridges.across import ACROSS
from bridgeflow.bridges.allbridge import ALLBRIDGE
from bridgeflow.bridges.debridge import DEBRIDGE
from bridgeflow.bridges.mayan import MAYAN
from bridgeflow.bridges.stargate_v1 import STARGATE_V1
from bridgeflow.bridges.stargate_v2 import STARGATE_V2
from bridgeflow.bridges.wormhole import WORMHOLE

BRIDGES = (ACROSS, ALLBRIDGE, DEBRIDGE, MAYAN, STARGATE_V1, STARGATE_V2, WORMHOLE)
