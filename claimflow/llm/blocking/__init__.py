"""URL filtering that propagates allow and block decisions across redirects and canonical links."""
